"""Analytics queries for growth trends, forecasts, reporting anomalies and frequently reported drugs."""
