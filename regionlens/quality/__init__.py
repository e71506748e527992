"""Data quality checks for records dropped, rejected or overwritten by cleaning and loading."""
