"""Statistical models of the funnel, fitted with Spark aggregations and MLlib."""
