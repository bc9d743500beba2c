"""Structured Streaming versions of the retention figures, kept current as orders arrive."""
