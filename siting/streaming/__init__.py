"""Structured Streaming jobs over fetch pages landing in a folder."""
