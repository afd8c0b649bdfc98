"""Structured Streaming forms of the intake and deal jobs."""
