"""Structured Streaming processing of order-event messages."""
