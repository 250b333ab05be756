"""Structured Streaming versions of the load: order lines and feed polls as they arrive."""
