"""Statistical models of customer behaviour, fitted on Spark."""
