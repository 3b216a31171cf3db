"""I/O for landing directories, tables and shared scratch storage."""
