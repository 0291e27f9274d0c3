"""Dashboard analytics over the snapshot history."""
