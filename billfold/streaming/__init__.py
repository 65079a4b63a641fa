"""Structured Streaming jobs. Each stores a checkpoint alongside its output and resumes from it."""
