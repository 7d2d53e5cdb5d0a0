"""Structured Streaming jobs on a transactions topic. All `start_` functions are non-blocking."""
