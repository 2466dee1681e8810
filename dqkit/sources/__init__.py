"""Reading tables and document exports, and writing the logs the jobs keep."""
