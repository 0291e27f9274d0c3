"""Machine learning models trained on the snapshot history."""
