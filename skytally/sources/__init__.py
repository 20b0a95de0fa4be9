"""I/O for input tables, CSV deliveries, month-partitioned tables and the shared working directory."""
