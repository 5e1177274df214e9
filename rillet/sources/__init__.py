"""Readers and writers: typed files, named tables, topics, synthetic data."""
