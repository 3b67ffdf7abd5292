"""DuckDB reference SQL defining the expected results of the distance queries."""

from tallyspan.queries.shared_sql import (
    EMBEDDINGS,
    FEATURES,
    SHORTLIST_MEMBERS,
    PICKUPS,
    PROBES,
    STATIONS,
    nearest_center,
    pairs,
    squared_distance,
    traversal,
)

_NEAREST_STATIONS = nearest_center(PICKUPS, STATIONS)


def _spread_sql(source: str, group_key: str) -> str:
    return f"""
    SELECT g AS {group_key}, n_points, coalesce(sqrt(max(d2)), 0) AS diameter, avg(sqrt(d2)) AS avg_distance
    FROM (SELECT {group_key} AS g, count(*) AS n_points FROM {source} WHERE {group_key} IS NOT NULL GROUP BY g)
    LEFT JOIN {pairs(source, group_key)} USING (g) GROUP BY g, n_points
    """


def _farthest_pair_2d_sql(group_key: str) -> str:
    """Build a brute-force subquery for each group's farthest pair of pickups: ``g, n_points, i, j, distance``."""
    return f"""(
    WITH flat AS MATERIALIZED (SELECT {group_key} AS g, id, v[1] AS x, v[2] AS y FROM {PICKUPS}),
    measured AS NOT MATERIALIZED (
        SELECT a.g, a.id AS i, b.id AS j, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2
        FROM flat a JOIN flat b ON a.g IS NOT DISTINCT FROM b.g AND a.id < b.id),
    longest AS (
        SELECT measured.* FROM measured JOIN (SELECT g, max(d2) AS d2 FROM measured GROUP BY g) top
        ON measured.g IS NOT DISTINCT FROM top.g AND measured.d2 = top.d2
        QUALIFY row_number() OVER (PARTITION BY measured.g ORDER BY i, j) = 1)
    SELECT sizes.g, n_points, i, j, coalesce(sqrt(d2), 0) AS distance
    FROM (SELECT g, count(*) AS n_points FROM flat GROUP BY g) sizes
    LEFT JOIN longest ON sizes.g IS NOT DISTINCT FROM longest.g)"""


VALIDATE_POINTS = """
SELECT fleet,
       CASE WHEN v IS NULL THEN 'null_vector'
            WHEN len(v) <> 2 THEN 'wrong_width'
            WHEN v[1] IS NULL OR v[2] IS NULL THEN 'null_value'
            WHEN NOT (isfinite(v[1]) AND isfinite(v[2])) THEN 'not_finite'
            ELSE 'ok' END AS status,
       count(*) AS n
FROM pickups GROUP BY ALL
"""

PAIRWISE_DISTANCES = (
    f"SELECT g AS list_id, i, j, d2 FROM {pairs(SHORTLIST_MEMBERS, 'list_id')}"
)

PROBE_DISTANCES = f"SELECT a.vec_id, b.probe_id, {squared_distance()} AS d2 FROM {FEATURES} a, {PROBES} b"

NEAREST_STATION = (
    f"SELECT point_id, center AS station_id, min_d2 FROM {_NEAREST_STATIONS}"
)

FARTHEST_PICKUPS = f"""
SELECT row_number() OVER (ORDER BY min_d2 DESC, id)::INT AS place, point_id, sqrt(min_d2) AS distance
FROM {_NEAREST_STATIONS} QUALIFY place <= 100
"""

FARTHEST_POINT = f"""
SELECT vec_id, sqrt(min_d2) AS distance FROM {nearest_center(FEATURES, PROBES)} ORDER BY min_d2 DESC, id LIMIT 1
"""

STATION_COVERAGE = f"""
SELECT station_id, count(point_id) AS n_points, sqrt(max(min_d2)) AS radius, avg(sqrt(min_d2)) AS avg_distance,
       first(fleet ORDER BY n DESC, fleet) FILTER (fleet IS NOT NULL) AS top_fleet
FROM {STATIONS} LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY center, fleet) AS n FROM {_NEAREST_STATIONS})
ON center = station_id GROUP BY station_id
"""

FARTHEST_PAIR = (
    f"SELECT i, j, distance FROM {_farthest_pair_2d_sql('0')} WHERE n_points > 1"
)

DIAMETER_BY_FLEET = (
    f"SELECT g AS fleet, n_points, i, j, distance FROM {_farthest_pair_2d_sql('fleet')}"
)

FARTHEST_REMAINING_PAIR = f"""
WITH remaining AS (SELECT * FROM {FEATURES} ANTI JOIN shortlists USING (vec_id))
SELECT i, j, sqrt(d2) AS distance FROM {pairs("remaining")} ORDER BY d2 DESC, i, j LIMIT 1
"""

DIAMETER_EXACT = f"""
SELECT (SELECT count(*) FROM {EMBEDDINGS}) AS n_points, coalesce(sqrt(max(d2)), 0) AS distance FROM {pairs(EMBEDDINGS)}
"""

AVERAGE_PAIRWISE_DISTANCE = f"""
SELECT (SELECT count(*) FROM {EMBEDDINGS}) AS n_points, count(*) AS n_pairs, avg(sqrt(d2)) AS avg_distance
FROM {pairs(EMBEDDINGS)}
"""

SHIFT_SPREAD = _spread_sql(PICKUPS, "shift_id")

CLASS_SPREAD = _spread_sql(FEATURES, "label")

DIAMETER_K_CENTER = f"""
WITH centers AS (
    SELECT * FROM {traversal(FEATURES, "step <= 32")} JOIN (SELECT unnest([1, 2, 4, 8, 16, 32]) AS k) ON step <= k),
estimates AS (
    SELECT k, sqrt(max({squared_distance()})) AS estimate FROM centers a JOIN centers b USING (k) GROUP BY k),
served AS (SELECT k, a.id, min({squared_distance()}) AS min_d2 FROM {FEATURES} a, centers b GROUP BY ALL)
SELECT k, estimate, sqrt(max(min_d2)) AS radius, estimate + 2 * radius AS upper_bound
FROM estimates JOIN served USING (k) GROUP BY k, estimate
"""
