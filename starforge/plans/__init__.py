"""Batch jobs for the property warehouse, built from the generic operators."""
