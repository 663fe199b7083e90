"""Deterministic forecasting, clustering and model fitting for planning."""
