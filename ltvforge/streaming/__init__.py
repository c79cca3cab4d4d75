"""Structured Streaming jobs: flatten arriving events and score arriving feature rows."""
