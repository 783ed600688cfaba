"""Declarative data quality rules, rule evaluation, result storage and data health monitors."""
