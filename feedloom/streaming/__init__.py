"""Structured Streaming jobs, each with its own checkpoint and an idempotent sink."""
