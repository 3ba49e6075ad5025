"""Jobs that load and maintain the hourly fact table."""
