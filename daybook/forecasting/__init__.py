"""Forecasting models and evaluation for multiple time series."""
