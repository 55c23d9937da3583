"""Intrusion detectors and the cascade that chains them."""
