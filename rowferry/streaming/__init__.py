"""Structured Streaming jobs that update warehouse tables exactly once per micro-batch."""
