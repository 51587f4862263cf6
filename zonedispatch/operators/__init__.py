"""Relational building blocks: running scans, keyed changes, matching and reports."""
