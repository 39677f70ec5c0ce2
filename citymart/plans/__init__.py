"""Reports. Each is a DataFrame transformation with an entry point that reads its tables from a data directory."""
