"""Cleaning, profiling and duplicate detection for the shop customer table."""
