"""DataFrame -> DataFrame operators of the clickstream job."""
