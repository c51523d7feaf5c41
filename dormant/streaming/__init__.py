"""Continuously maintained load counts on Structured Streaming."""
