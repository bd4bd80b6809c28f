"""Converts HTML pages to their visible text, preserving the page layout."""
