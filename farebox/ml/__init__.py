"""Fare, duration, distance-class and demand models, and their evaluation metrics."""
