"""DataFrame operators over fleet telemetry, grouped by subject."""
