"""Readers for input tables and CSV extracts, and writers for results."""
