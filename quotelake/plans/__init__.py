"""Batch jobs for snapshot ETL and lake table maintenance."""
