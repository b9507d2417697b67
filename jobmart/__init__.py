"""Job-posting analytics on Spark: collection, lake, mart, dashboards and recommendations."""
