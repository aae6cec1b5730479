"""Structured Streaming hops: topic -> bronze -> silver -> counters, each with its own checkpoint."""
