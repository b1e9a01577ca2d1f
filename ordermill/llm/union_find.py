"""Vectorized union-find that reduces a task's edges to at most one per row before Spark merges them."""

import numpy as np


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union ``src`` and ``dst`` pairwise and return the minimum index in each element's component.

    ``roots`` is the result of a previous call, or ``np.arange(num_rows)`` for the first call.
    """
    roots = roots.copy()
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
