"""Structured Streaming versions of the clickstream jobs.

Streams read a folder in which new Parquet files of the log arrive, with a
declared all-string schema. Aggregation state lives in Spark's checkpointed
state store; results are committed per micro-batch into versioned stored
tables whose version is the batch id, so a batch that is replayed after a
failure or restart finds its version committed and changes nothing.
"""
