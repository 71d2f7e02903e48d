"""Estimation and forecasting models trained on the accepted rows."""
