"""Reports on rental listings and their source exports."""
