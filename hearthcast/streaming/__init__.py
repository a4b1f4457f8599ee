"""Structured Streaming jobs for incoming requests and weather data."""
