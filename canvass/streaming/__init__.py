"""Structured Streaming jobs over arriving archive files and landed loads."""
