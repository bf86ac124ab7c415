"""End-to-end jobs that read input files or tables and produce reports and persisted results."""
