"""The churn model: features, training, registry, scoring and analysis."""
