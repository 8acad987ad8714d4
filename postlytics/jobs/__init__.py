"""Batch jobs that read from and write to paths, also exposed as ``python -m postlytics`` commands."""
