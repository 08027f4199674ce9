"""Writers: typed tables, idempotent batch writes and topic publishing."""
