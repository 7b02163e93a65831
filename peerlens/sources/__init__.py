"""sources of peerlens."""
