"""Structured Streaming jobs. Each call processes all pending input, then returns."""
