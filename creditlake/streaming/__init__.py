"""Structured Streaming jobs over the card transaction feed."""
