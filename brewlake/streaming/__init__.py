"""Structured Streaming jobs over raw listing rows as they arrive: the
newest version per listing, reports kept current from it, and arrivals per
day."""
