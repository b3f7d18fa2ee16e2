"""Estimates, forecasts and models for planning the reward programmes."""
