"""Structured Streaming jobs over the registration request stream."""
