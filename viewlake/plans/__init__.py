"""Whole jobs composed from operators, and runnable entry points."""
