"""Input readers with explicit schemas, and output writers."""
