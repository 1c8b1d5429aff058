"""Structured Streaming jobs: message enrichment, raw landing and alerts."""
