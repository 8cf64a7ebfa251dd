"""Small classifiers that are trained on a bounded sample and shipped to executors for inference."""
