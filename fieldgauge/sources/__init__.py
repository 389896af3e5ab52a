"""Readers for tables, key lists, rule files, a relational database and the document service."""
