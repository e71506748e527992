"""End-to-end jobs, from the API or the raw zone through to the reports."""
