"""DataFrame transformations over telemetry records."""
