"""Structured Streaming jobs whose results are independent of batch size, arrival order and restarts."""
