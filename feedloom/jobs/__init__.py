"""Batch jobs that store their results in a workspace."""
