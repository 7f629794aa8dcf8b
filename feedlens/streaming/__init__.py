"""Structured Streaming: per-feed ingest, restart-safe sinks, redelivery removal, running counts, upserts."""
