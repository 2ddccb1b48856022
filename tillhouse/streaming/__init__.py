"""Structured Streaming jobs that keep tables current, with results that do not depend on arrival order."""
