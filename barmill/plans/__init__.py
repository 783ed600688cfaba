"""Batch jobs that read one data lake zone and write the next: raw, curated, features."""
