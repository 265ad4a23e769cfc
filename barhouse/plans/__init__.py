"""Batch jobs that write to warehouse tables. Every job is safe to retry after a failure."""
