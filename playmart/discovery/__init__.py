"""Relationships between songs, artists and listeners, derived from listening history."""
