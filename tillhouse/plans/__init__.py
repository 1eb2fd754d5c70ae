"""The full refresh: raw copies, staging tables, the star schema and its publication."""
