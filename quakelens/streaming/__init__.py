"""Structured Streaming jobs that score received telemetry lines."""
