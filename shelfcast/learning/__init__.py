"""Tweedie model training and scoring, with all segments processed in the same Spark jobs."""
