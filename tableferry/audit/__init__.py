"""Read-only consistency checks between a source and its replica."""
