"""Nearest-neighbour joins."""
