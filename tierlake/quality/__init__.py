"""Data quality checks for the feed and stored layers, and repairs for a corrupted history."""
