"""Trace analytics on Spark: span records to trace summaries and span details."""
