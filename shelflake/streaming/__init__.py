"""Structured Streaming jobs: topic -> Bronze -> Silver sales and returns."""
