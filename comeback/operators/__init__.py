"""Retention operators: ``DataFrame -> DataFrame`` functions."""
