"""Data sources and table storage: extracts, databases, the currency feed, the data lake and Parquet."""
