"""Structured Streaming jobs: incidents arriving in load order, numeric lines arriving in file order."""
