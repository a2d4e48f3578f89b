"""Ingest source data into the lake and load it into staging."""
