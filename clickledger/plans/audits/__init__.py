"""Data quality checks for the log, the topics and the fact table."""
