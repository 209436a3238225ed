"""Data sources and sinks: files, databases, manifests and stored results."""
