"""Batch jobs built from the operators and sinks."""
