"""End-to-end copy jobs for a statistics office, for use as trial runs or templates.

Each job takes a session and a directory of Parquet tables. It mounts the tables it needs in a ``Sandbox``,
runs real copies there, and returns the data read back from the targets. The ``*_SQL`` constants are
equivalent DuckDB queries that compute the same results directly from the source tables.
"""
