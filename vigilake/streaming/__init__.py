"""Structured Streaming jobs over the message logs and the fetched report pages."""
