"""Defaults shared by the jobs. Nothing reads the system clock, so every run is reproducible."""

from datetime import date

AS_OF = date(2026, 1, 1)
"""Reference date for computing ages and tenures."""

TRAIN_CUTOFF = date(2025, 7, 1)
"""End of the training period (exclusive)."""

VALIDATION_END = date(2025, 10, 1)
"""End of the validation period (exclusive)."""

SEED = 42
"""Seed for all random operations."""
