"""Data sources: the quote service, lake files and Parquet datasets."""
