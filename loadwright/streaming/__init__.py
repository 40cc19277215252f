"""Structured Streaming loads: landed payloads or staged batches upserted per micro-batch."""
