"""Forecasting and unsupervised models trained on price history."""
