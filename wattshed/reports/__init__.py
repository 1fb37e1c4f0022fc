"""Rankings, summaries, correlations and estimates for analysts."""
