"""Data movement operators: staging, loading and resumable runs."""
