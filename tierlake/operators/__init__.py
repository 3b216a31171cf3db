"""Generic DataFrame operators, parameterized by keys and columns, with no tier-specific logic."""
