"""Job-advertising analytics on Spark: from raw click events to hourly facts and dashboards."""

__version__ = "0.1.0"
