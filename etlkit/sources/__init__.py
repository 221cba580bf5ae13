"""Readers: files, JDBC databases and DB-API databases."""
