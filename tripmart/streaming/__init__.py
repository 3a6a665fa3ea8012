"""Structured Streaming jobs: continuous cleaning and hourly demand."""
