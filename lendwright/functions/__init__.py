"""Native Spark SQL column expressions for use in both batch and streaming queries."""
