"""Standalone loads defined in code, with one job per target and load strategy."""
