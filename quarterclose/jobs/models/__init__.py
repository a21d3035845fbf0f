"""Models trained with Spark MLlib."""
