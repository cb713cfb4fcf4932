"""Scans, sinks and durable tables."""
