"""DataFrame -> DataFrame steps of the churn analysis."""
