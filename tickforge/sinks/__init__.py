"""Writers: tick archive, bar store upsert, latest-value tables and topic messages."""
