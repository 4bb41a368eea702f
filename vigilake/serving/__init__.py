"""Serving layer: views, dimensions and metrics for dashboards."""
