"""Feature preparation, and training, comparison and explanation of churn models."""
