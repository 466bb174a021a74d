"""Data quality checks for invalid telemetry and the records that reports silently drop as a result."""
