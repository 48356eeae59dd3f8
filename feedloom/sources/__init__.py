"""Readers and parsers that turn files, feeds and raw lines into typed rows."""
