"""Structured Streaming jobs over the payment and prediction topics."""
