"""Sinks: warehouse tables (staging, final, dimensions, audit), CSV exports and JDBC."""
