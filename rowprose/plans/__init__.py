"""Batch jobs that read, transform, write and report."""
