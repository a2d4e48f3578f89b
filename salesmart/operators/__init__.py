"""Reusable DataFrame transformations that Spark does not provide, composed from its built-in operations."""
