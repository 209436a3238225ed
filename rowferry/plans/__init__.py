"""Batch jobs that compose operators, persist the results and log each run."""
