"""Structured Streaming jobs: cursor maintenance and the incident upsert stream."""
