"""DuckDB SQL reference implementations of the center queries."""

from tallyspan.queries.shared_sql import (
    EMBEDDINGS,
    FEATURES,
    PICKUPS,
    STATIONS,
    bucket,
    nearest_center,
    squared_distance,
    traversal,
)

K_CENTER_RESUME = (
    f"SELECT step, id AS point_id, gap FROM {traversal(PICKUPS, 'step <= 24')}"
)

K_CENTER_CLUSTERS = f"""
WITH centers AS {traversal(FEATURES, "step <= 16")}
SELECT vec_id, step AS cluster_no, centers.id AS center_id, sqrt(min_d2) AS distance
FROM {nearest_center(FEATURES, "centers", "step")} JOIN centers ON center = step
"""

K_CENTER_BY_FLEET = f"""
WITH centers AS {traversal(PICKUPS, "step <= 8", "fleet")},
served AS (
    SELECT fleet, a.id, min({squared_distance()}) AS min_d2
    FROM {PICKUPS} a JOIN centers b ON fleet IS NOT DISTINCT FROM g GROUP BY ALL)
SELECT fleet, step, id AS point_id, gap, radius
FROM centers JOIN (SELECT fleet, sqrt(max(min_d2)) AS radius FROM served GROUP BY fleet) ON fleet IS NOT DISTINCT FROM g
"""

PARTITION_CORESET = f"""
SELECT g AS bucket, step, id AS vec_id, gap FROM {traversal(FEATURES, "step <= 8", bucket("id", 32))}
"""

K_CENTER_FROM_CORESET = f"""
WITH coreset AS {traversal(PICKUPS, "step <= 48", bucket("id", 64))},
centers AS {traversal("coreset", "step <= 48")}
SELECT step, centers.id AS point_id, count(center) AS n_points, coalesce(sqrt(max(min_d2)), 0) AS radius
FROM centers LEFT JOIN {nearest_center(PICKUPS, "centers", "step")} ON center = step GROUP BY step, centers.id
"""

CORESET_REFRESH = f"""
WITH latest AS (SELECT max(batch_no) FROM feature_vectors),
earlier AS (SELECT id, v FROM {FEATURES} WHERE batch_no < (FROM latest)),
candidates AS (
    SELECT id, v FROM {traversal("earlier", "step <= 8", bucket("id", 32))}
    UNION ALL
    SELECT id, v FROM {FEATURES} WHERE batch_no = (FROM latest))
SELECT g AS bucket, step, vec_id, batch_no
FROM {traversal("candidates", "step <= 8", bucket("id", 32))} JOIN feature_vectors ON id = vec_id
"""

EXTEND_STATIONS = f"""
WITH served AS (SELECT p.id, p.v, min_d2 FROM {PICKUPS} p LEFT JOIN {nearest_center(PICKUPS, STATIONS)} USING (id))
SELECT step, id AS point_id, gap FROM {traversal("served", "step <= 20", min_d2="min_d2")}
"""

COVER_TO_RADIUS = (
    f"SELECT step, id AS point_id, gap FROM {traversal(PICKUPS, 'sqrt(d2) > 0.4')}"
)

CLUSTER_CLASS_COUNTS = f"""
WITH centers AS {traversal(EMBEDDINGS, "step <= 8")}
SELECT center AS cluster_no, label, count(*) AS n,
       row_number() OVER (PARTITION BY center ORDER BY count(*) DESC, label) = 1 AS is_top
FROM {nearest_center(EMBEDDINGS, "centers", "step")} WHERE label IS NOT NULL GROUP BY center, label
"""
