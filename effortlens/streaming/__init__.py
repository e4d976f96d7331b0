"""Structured Streaming jobs over note exports arriving as files."""
