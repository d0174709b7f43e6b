"""Structured Streaming jobs that keep the clean lines, revenue, features and scores current."""
