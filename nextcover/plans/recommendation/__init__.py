"""Jobs that generate per-client recommendations with each recommender."""
