"""Batch jobs that read stored data, apply the plans, then write and verify the results."""
