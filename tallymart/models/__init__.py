"""Forecasting, segmentation and recommendation models trained on the sales history."""
