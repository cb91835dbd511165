"""Composite jobs that chain operators into one Spark plan."""
