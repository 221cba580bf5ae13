"""Catalog tables, catalog management and repeatable writes."""
