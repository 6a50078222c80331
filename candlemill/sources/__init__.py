"""Readers for raw input files and stored tables."""
