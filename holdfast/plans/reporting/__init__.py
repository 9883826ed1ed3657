"""Reports on the customer table: churn by segment and the factors associated with churn."""
