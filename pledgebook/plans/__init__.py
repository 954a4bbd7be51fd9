"""Idempotent batch jobs that chain sources, stages and sinks."""
