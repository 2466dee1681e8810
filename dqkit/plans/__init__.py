"""End-to-end jobs: compositions of operators with their reads and writes."""
