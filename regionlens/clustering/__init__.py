"""Socioeconomic profiling with k-means, fitted on many groups of any size at once."""
