"""DataFrame -> DataFrame operators of the clickstream analytics."""
