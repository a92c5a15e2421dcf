"""Structured Streaming jobs with checkpoints."""
