"""Multi-step plans: training data, model fitting and tuning, the full study."""
