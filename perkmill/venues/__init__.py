"""Venue locations and weather enrichment."""
