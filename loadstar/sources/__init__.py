"""Readers: lake tables, CSV records from objects and files, object listings
and decodes, and partitioned JDBC reads."""
