"""Batch jobs that load records through the lake layers and persist the results."""
