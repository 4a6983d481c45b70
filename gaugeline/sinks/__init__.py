"""Sinks for all side effects: table writes and HTTP requests to the observation server."""
