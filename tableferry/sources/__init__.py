"""Table metadata and storage: names, table definitions, the catalog and the underlying file systems."""
