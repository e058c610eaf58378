"""Running Structured Streaming queries with checkpoints and idempotent sinks."""
