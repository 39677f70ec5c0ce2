"""Reports on customer companies and their source files."""
