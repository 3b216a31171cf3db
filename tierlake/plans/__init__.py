"""Batch jobs for the lake. Each takes table locations and commits atomically."""
