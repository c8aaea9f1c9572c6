"""Structured Streaming jobs over the policy change feed."""
