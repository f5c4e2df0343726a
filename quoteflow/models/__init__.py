"""Forecasting, clustering and scoring models trained on quotes with Spark ML."""
