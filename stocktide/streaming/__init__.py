"""Structured Streaming jobs over website visits, the change feed and the lake."""
