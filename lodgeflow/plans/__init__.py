"""Warehouse models, marts, analyses and audits."""
