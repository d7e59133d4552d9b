"""Composite jobs: capture jobs writing history and CSV, and multi-part reports."""
