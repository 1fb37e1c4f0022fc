"""Catalogue change tracking across snapshots and the update feed."""
