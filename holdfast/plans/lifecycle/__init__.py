"""Customer lifecycle analysis: record history, purchases and churn over time."""
