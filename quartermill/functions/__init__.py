"""Shared parsing functions for scalar values and pages."""
