"""Batch and streaming input sources with fixed schemas."""
