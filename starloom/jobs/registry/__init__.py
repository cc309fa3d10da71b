"""Maintain and inspect the registry of targets and sources."""
