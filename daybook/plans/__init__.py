"""Batch jobs: individual loads, end-to-end daily runs, restarts and merges."""
