"""Preparing text for language-model training: cleaning, de-duplication, scoring and tokenising."""
