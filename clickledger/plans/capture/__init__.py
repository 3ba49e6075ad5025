"""Change data capture (CDC) jobs that read new rows from, and write them to, the raw event log."""
