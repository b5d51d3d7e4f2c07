"""basketflow: Spark-native clickstream analytics for an online shop.

The library cleans raw web-log events with embedded JSON, derives market
baskets, item pairs, user category profiles, a product catalog and abandoned
carts, labels carts with a recovery campaign, and publishes serving tables.
Every operator is a lazy DataFrame -> DataFrame function; jobs that read
and write stored tables live in :mod:`basketflow.jobs` and
:mod:`basketflow.plans`.
"""

__version__ = "0.1.0"
