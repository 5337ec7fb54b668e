"""Structured Streaming jobs over newly arrived postings."""
