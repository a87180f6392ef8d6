"""Streaming jobs: continuous enrichment, keyed writes and live panels."""
