"""A sales warehouse on Apache Spark: ingest, staging, star schema, data tests and reports."""
