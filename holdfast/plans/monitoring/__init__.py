"""Monitoring of deployed models: their logged scores and their input data."""
