"""Structured Streaming jobs over shop-floor bookings as they arrive."""
