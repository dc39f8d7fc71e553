"""Statistical models, fitted on grouped aggregates computed in Spark."""
