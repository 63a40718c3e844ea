"""Structured Streaming jobs that incrementally update tables from sales reports and prices."""
