"""sinks of peerlens."""
