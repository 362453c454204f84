"""Structured Streaming over the landing directory: sources, running results, sinks."""
