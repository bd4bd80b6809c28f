"""Batch jobs that write warehouse tables: loads, mart refreshes and maintenance."""
