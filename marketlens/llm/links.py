"""Spanning trees of links found inside a task."""

from __future__ import annotations

import numpy as np


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches; itself if none earlier."""
    first = np.arange(len(linked))
    while True:
        near = np.where(linked, first, len(linked)).min(axis=1, initial=len(linked))
        lower = np.minimum(first, near)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower
