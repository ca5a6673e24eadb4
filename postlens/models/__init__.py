"""Fitted models: text vectorizers, clusters, topics and next-day classifiers."""
