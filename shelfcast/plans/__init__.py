"""Pipelines that chain operators to read, transform and write tables."""
