"""Data quality checks and reports for the API, the file layers, the history table and its views."""
