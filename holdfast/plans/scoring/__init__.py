"""Scoring of new records, and model retraining and promotion."""
