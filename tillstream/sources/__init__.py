"""Readers and writers: message logs, lake tables, archives, databases and warehouses."""
