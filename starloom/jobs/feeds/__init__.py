"""Prepare and profile the feeds before they are loaded."""
