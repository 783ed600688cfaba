"""Analyses built on bars and features: signals, cross-sections, peer correlations, similarity search and news."""
