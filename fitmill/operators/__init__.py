"""Reusable, dataset-agnostic DataFrame operators. Callers specify which columns to use."""
