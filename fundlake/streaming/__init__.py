"""Structured Streaming jobs: continuous landing and a live latest-price table."""
