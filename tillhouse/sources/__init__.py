"""Data sources and sinks: the live shop, relational databases and warehouse layers."""
