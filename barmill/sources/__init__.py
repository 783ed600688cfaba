"""I/O for input tables, raw files, date partitions and atomically updated tables."""
