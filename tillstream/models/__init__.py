"""Forecasting, segmentation, recommendation and scoring models trained on order history."""
