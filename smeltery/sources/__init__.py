"""Batch and streaming readers for landed Bronze files and CDC records."""
