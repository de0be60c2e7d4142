"""Reusable DataFrame operators: de-duplication, list explosion, top-k per group,
global positions, exact and approximate neighbour search and language profiles."""
