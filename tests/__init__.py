"""Test suite for rillet."""
