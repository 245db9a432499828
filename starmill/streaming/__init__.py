"""Structured Streaming jobs that keep the warehouse and its monitors up to date."""
