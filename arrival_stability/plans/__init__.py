"""Batch jobs: entry points that read named tables, apply operators and write the results."""
