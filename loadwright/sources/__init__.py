"""Request building, fetching and flattening of landed API payloads."""
