"""Structured Streaming jobs over live ratings, prediction requests and incoming files."""
