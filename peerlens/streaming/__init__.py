"""streaming of peerlens."""
