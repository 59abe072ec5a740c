"""Structured Streaming jobs over the sale message feed."""
