"""Structured Streaming: continuous event capture and half-hourly alerts."""
