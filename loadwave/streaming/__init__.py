"""Structured Streaming jobs over the telemetry feed."""
