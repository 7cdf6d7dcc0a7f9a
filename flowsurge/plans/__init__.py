"""End-to-end pipelines: daily traffic and detection, match reports and table loads."""
