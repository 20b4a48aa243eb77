"""Readers for feeds and raw files, and table storage."""
