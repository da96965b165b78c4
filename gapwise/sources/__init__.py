"""Readers for the activity topic and the stored results tables."""
