"""Machine learning models trained on the comment data."""
