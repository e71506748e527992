"""Fact table analytics: population size and development, inequality, trends and sketches."""
