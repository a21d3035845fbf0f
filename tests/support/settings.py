"""Spark session settings for tests."""

# Simulate large-scale execution on small data: keep many partitions and force sliced shuffle joins.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.quarterclose.maxBroadcastBytes": "0",
    "spark.quarterclose.rowsPerSlice": "10",
}
