"""Batch jobs that write to tables, topics and databases."""
