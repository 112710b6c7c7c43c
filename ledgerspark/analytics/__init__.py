"""Estimates, audit samples, agency master data, forecasts and classification."""
