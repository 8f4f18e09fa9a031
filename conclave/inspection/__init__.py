"""Utilities for inspecting fitted models as DataFrames."""
