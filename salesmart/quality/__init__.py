"""Data quality: pre-load staging rules, post-build tests, and source audits."""
