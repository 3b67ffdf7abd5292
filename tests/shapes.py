"""Point sets that exercise edge cases in pruning, candidate filtering and tie-breaking."""

import numpy as np

from tests.support import assign_ids


def plane() -> dict:
    """Return groups of 2D points keyed by name. One group has a null key."""
    rng = np.random.default_rng(1)
    angles = rng.uniform(0, 2 * np.pi, 120)
    dense_cluster = np.rint(rng.normal([27.3, -41.6], 0.05, (400, 2)) * 1e3) / 1e3
    return _assign_group_ids(
        {
            "city with strays": np.vstack(
                [dense_cluster, rng.normal([27.3, -41.6], 1.0, (8, 2))]
            ),
            "a third on one outer spot": np.vstack(
                [rng.normal(size=(200, 2)), np.full((100, 2), 9.0)]
            ),
            "grid with ties": rng.integers(0, 6, (250, 2)),
            "circle": np.column_stack([np.cos(angles), np.sin(angles)]),
            "line": np.outer(rng.integers(0, 60, 150), [1, 2]),
            "all coincide": np.full((130, 2), 0.1),
            None: rng.normal(size=(40, 2)),
            "three": [[0, 0], [1, 0], [5, 5]],
            "one": [[1, 1]],
        }
    )


def space(width: int = 9) -> dict:
    """Return groups of `width`-dimensional points keyed by name."""
    rng = np.random.default_rng(2)
    gaussian_clusters = rng.normal(size=(220, width)) + 4 * rng.normal(
        size=(4, width)
    ).repeat(55, axis=0)
    return _assign_group_ids(
        {
            "clouds with repeats": np.vstack(
                [gaussian_clusters, gaussian_clusters[:30]]
            ),
            "far from the origin": 1e9 + rng.normal(size=(90, width)),
            "corners of a cube": rng.integers(0, 2, (120, width)),
            "one very remote": np.vstack(
                [rng.normal(size=(80, width)), np.full((1, width), 1e12)]
            ),
            "two": rng.normal(size=(2, width)),
        }
    )


def _assign_group_ids(groups: dict) -> dict:
    return {
        name: assign_ids(vectors, seed)
        for seed, (name, vectors) in enumerate(groups.items())
    }
