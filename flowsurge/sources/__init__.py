"""Table schemas, partition-aware scans, CSV and list files, and the report table."""
