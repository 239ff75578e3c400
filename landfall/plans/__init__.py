"""Idempotent batch jobs that load and update the warehouse."""
