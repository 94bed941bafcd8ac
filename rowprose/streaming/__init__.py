"""Structured Streaming jobs that incrementally update a corpus, an audit or a sample."""
