"""Structured Streaming jobs that keep the archive, labels and live metrics up to date."""
