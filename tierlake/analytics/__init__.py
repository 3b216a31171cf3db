"""Subscription analytics as DataFrame transformations. This package does not write data."""
