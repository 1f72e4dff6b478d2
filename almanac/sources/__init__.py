"""Readers and writers: landed tables, the stored weather table, JDBC and the forecast service."""
