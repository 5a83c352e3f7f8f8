"""Statistical models: filters and forecasts per series, and factors, clusters and classifiers across series."""
