"""Readers and writers. Each text format is parsed from a DataFrame of lines."""
