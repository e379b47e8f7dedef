"""Structured Streaming jobs: micro-batch fan-out to history and current state."""
