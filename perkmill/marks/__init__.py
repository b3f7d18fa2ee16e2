"""Reward payouts for school grades, driven by a paginated change feed."""
