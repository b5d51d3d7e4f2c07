"""Readers of the input tables and writers of stored results."""
