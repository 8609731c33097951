"""Readers and writers: landed answers, managed tables, JDBC and HTTP fetch."""
