"""Declared schemas and preflight validation for the twelve source tables, plus fee feed parsing."""
