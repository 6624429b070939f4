"""Structured Streaming sources, sinks and the streaming forms of the jobs."""
