"""I/O for tables with declared schemas, CSV deliveries, scratch directories and upsertable tables."""
