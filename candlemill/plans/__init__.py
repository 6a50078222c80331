"""Idempotent batch jobs that combine operators to keep a store's tables up to date."""
