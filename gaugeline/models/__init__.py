"""Models for the digital twin. Each is fitted by aggregation and stored as a plain table."""
