"""The star schema: a calendar, ten dimensions and four fact tables, built from staging."""
