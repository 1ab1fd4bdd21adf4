"""Structured Streaming versions of the plans, with checkpointed sinks."""
