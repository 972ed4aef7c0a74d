"""Reusable DataFrame operators: reading resolution, ranks, correlation, series, gates, anomaly
bands, batching and models. Each takes DataFrames and returns a DataFrame plan."""
