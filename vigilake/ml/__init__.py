"""Seriousness classification, anomaly detection and pooled case forecasting."""
