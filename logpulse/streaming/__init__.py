"""Structured Streaming: replays, the counting query and its per-batch sinks."""
