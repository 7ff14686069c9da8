"""Validation, profiling, auditing and drift detection for the raw tables."""
