"""Reports kept live from the shard feed with Structured Streaming."""
