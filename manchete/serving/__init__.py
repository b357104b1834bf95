"""Batch serving of feed requests from the stored models."""
