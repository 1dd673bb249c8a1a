"""Schema, column and DataFrame helpers that are independent of catalogs and runs."""
