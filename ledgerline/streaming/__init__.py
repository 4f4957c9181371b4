"""Incremental jobs on Structured Streaming: consume-once file loads and running aggregates."""
