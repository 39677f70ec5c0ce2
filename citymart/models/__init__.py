"""Statistical models fitted on the tables."""
