"""Structured Streaming jobs. Each can process all available data and stop, or run continuously."""
