"""Readers of the landed raw tables and parsers of their formats."""
