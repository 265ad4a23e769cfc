"""Readers and writers for archive files, landed API responses, warehouse tables and databases."""
