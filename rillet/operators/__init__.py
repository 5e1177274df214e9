"""Relational operators: ranking and top-k, aggregates, dictionary lookup."""
