"""Structured Streaming versions of the police-community loads."""
