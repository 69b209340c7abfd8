"""Readers of landed tables and databases, and sinks for published envelopes."""
