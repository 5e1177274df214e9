"""Column functions: scalars, JSON validation and attributes, user functions."""
