"""Folds, holdouts and training samples."""
