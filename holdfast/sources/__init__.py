"""Readers and writers: input tables, CSV files, versioned output tables and synthetic data."""
