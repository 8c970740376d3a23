"""Readers for landed files and the raw tables they feed."""
