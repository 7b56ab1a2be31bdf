"""Spark analytics for workplace AI assistant and guardrail logs."""

__version__ = "0.1.0"
