"""Resolve a manifest into a validated list of table copies. Planning is read-only."""
