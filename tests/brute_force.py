"""Brute-force reference implementations in plain Python. Points are ``{id: vector}``."""

import math
from itertools import combinations


def split_words(text):
    if text is None:
        return []
    words = text.split(" ")
    while text and words and not words[-1]:
        words.pop()
    return words


def d2(a, b):
    total = 0.0
    for x, y in zip(a, b, strict=True):
        total += (x - y) * (x - y)
    return total


def distance(a, b):
    return math.sqrt(d2(a, b))


def pairs(points):
    return [
        (i, j, d2(points[i], points[j])) for i, j in combinations(sorted(points), 2)
    ]


def diameter(points):
    return math.sqrt(max((pair[2] for pair in pairs(points)), default=0.0))


def mean_distance(points):
    distances = [math.sqrt(pair[2]) for pair in pairs(points)]
    return math.fsum(distances) / len(distances) if distances else None


def nearest_center(vector, centers):
    """Return ``(key, squared distance)`` for the nearest of ``centers``, given as ``{key: vector}``."""
    return min((d2(vector, center), key) for key, center in centers.items())[::-1]


def radius(points, center_ids):
    centers = select_points(points, center_ids)
    return math.sqrt(max(nearest_center(v, centers)[1] for v in points.values()))


def traversal(points, k, first=None, existing=()):
    """Run a farthest-first traversal and return ``[(id, gap), ...]`` in selection order."""
    candidates = {
        id_: min((d2(v, center) for center in existing), default=math.inf)
        for id_, v in points.items()
    }
    chosen = []
    while candidates and len(chosen) < k:
        next_id = (
            first
            if first is not None and not chosen
            else min(candidates, key=lambda id_: (-candidates[id_], id_))
        )
        gap = math.sqrt(candidates.pop(next_id))
        chosen.append((next_id, gap if chosen or existing else None))
        candidates = {
            id_: min(min_d2, d2(points[id_], points[next_id]))
            for id_, min_d2 in candidates.items()
        }
    return chosen


def buckets(points, n_buckets):
    points_by_bucket = {}
    for id_, v in points.items():
        points_by_bucket.setdefault(id_ % n_buckets, {})[id_] = v
    return points_by_bucket


def coreset(points, k, n_buckets):
    return {
        id_: points[id_]
        for bucket in buckets(points, n_buckets).values()
        for id_, _ in traversal(bucket, k)
    }


def greedy_selection(points, k):
    if len(points) <= k:
        return sorted(points)
    selected_ids = []
    for i, j, _ in sorted(pairs(points), key=lambda pair: (-pair[2], pair[0], pair[1])):
        if (
            len(selected_ids) + 2 <= k
            and i not in selected_ids
            and j not in selected_ids
        ):
            selected_ids += [i, j]
    return (selected_ids + sorted(set(points) - set(selected_ids)))[:k]


def k_means(points, k, iterations):
    """Run Lloyd's algorithm with farthest-first initialization and return ``[(mean, n_points, cost), ...]``."""
    means = {
        cluster_id: points[id_]
        for cluster_id, (id_, _) in enumerate(traversal(points, k))
    }
    for remaining in range(iterations, -1, -1):
        clusters = {cluster_id: [] for cluster_id in means}
        for v in points.values():
            clusters[nearest_center(v, means)[0]].append(v)
        for cluster_id, members in clusters.items():
            if remaining and members:
                means[cluster_id] = [
                    math.fsum(coords) / len(members) for coords in zip(*members)
                ]
    return [
        (means[i], len(members), sum(d2(v, means[i]) for v in members))
        for i, members in clusters.items()
    ]


def select_points(points, ids):
    return {id_: points[id_] for id_ in ids}


def traversal_rows(chosen):
    """Convert a traversal to ``[(step, id, gap), ...]``."""
    return [(step, id_, gap) for step, (id_, gap) in enumerate(chosen, start=1)]
