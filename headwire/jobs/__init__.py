"""Batch jobs that write tables. Each takes its inputs and output locations as arguments."""
