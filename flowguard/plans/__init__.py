"""Idempotent batch jobs that chain operators, write tables and log their results."""
