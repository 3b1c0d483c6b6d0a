"""Structured Streaming jobs: the batch jobs run continuously as deliveries land."""
