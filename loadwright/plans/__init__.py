"""End-to-end jobs: weather and FX loads, exports and calendar upkeep."""
