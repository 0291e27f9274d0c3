"""Data sinks: file layers, catalog tables and published views."""
