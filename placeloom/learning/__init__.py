"""Models for place data. Each is trained on aggregates, so it needs few passes over the data."""
