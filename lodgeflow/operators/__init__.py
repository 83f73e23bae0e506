"""Reusable relational operators composed from Spark's DataFrame API."""
