"""Reusable DataFrame transformations, from dwelling extraction to nearest-neighbour joins."""
