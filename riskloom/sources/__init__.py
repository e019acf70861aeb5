"""I/O for tables, CSV deliveries, topics, run directories and shared scratch space."""
