"""Batch jobs that read data, apply operators, write output and report results."""
