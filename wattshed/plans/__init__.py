"""Idempotent batch jobs that move data between zones."""
