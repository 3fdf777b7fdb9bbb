"""Readers of raw logs and stored text, and the writers (sinks) of results."""
