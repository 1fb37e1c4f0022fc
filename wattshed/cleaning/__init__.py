"""Cleaning of raw specification rows and auditing of the resulting changes."""
