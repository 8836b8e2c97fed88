"""Structured Streaming versions of the validation, series statistics and seasonal index jobs."""
