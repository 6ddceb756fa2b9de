"""Continuous jobs: the same operators under Structured Streaming, with checkpoints."""
