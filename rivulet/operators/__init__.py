"""Relational building blocks, one module per domain."""
