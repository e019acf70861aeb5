"""Classifier specs, training, cross-validation, persistence and loading for scoring."""
