"""Batch jobs that connect operators to feeds and a store. Each job is safe to rerun after an interruption."""
