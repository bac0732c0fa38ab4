"""Reusable DataFrame operators: normalisation, predicates, review statistics,
joins, top-k, graph algorithms, set overlap and dense ids."""
