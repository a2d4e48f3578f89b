"""End-to-end pipelines, from the source to the reports."""
