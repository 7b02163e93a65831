"""plans of peerlens."""
