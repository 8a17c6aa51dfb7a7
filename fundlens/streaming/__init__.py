"""Structured Streaming jobs that apply landed responses as they arrive."""
