"""Read raw tables and persist loaded, published and temporary tables in shared storage."""
