"""Streaming jobs that keep stored tables up to date from the live feeds.

No job drops late data, and results are the same regardless of batching, arrival order or restarts.
"""
