"""Rankings, regional summaries, chart tables and their CSV exports."""
