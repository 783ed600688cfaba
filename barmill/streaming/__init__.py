"""Structured Streaming jobs. Each takes streaming DataFrames and returns a resumable ``StreamJob``."""
