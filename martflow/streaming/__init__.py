"""Structured Streaming jobs over the app-log stream."""
