"""DuckDB reference SQL defining the expected results of the diversity queries."""

from tallyspan.queries.shared_sql import (
    FEATURES,
    SHORTLIST_MEMBERS,
    PICKUPS,
    bucket,
    greedy_selection,
    traversal,
)

GREEDY_DIVERSE_SUBSET = (
    f"SELECT step, id AS vec_id, avg_distance FROM {greedy_selection(FEATURES, 9)}"
)

MAXIMIZE_DIVERSITY = f"""
WITH coreset AS {traversal(PICKUPS, "step <= 16", bucket("id", 64))}
SELECT step, id AS point_id, avg_distance FROM {greedy_selection("coreset", 16)}
"""

DIVERSITY_BY_CLASS = f"""
WITH labeled AS (SELECT *, {bucket("id", 8)} AS bucket FROM {FEATURES} WHERE label IS NOT NULL),
coreset AS (SELECT g.label, id, v FROM {traversal("labeled", "step <= 6", "struct_pack(label, bucket)")})
SELECT g AS label, step, id AS vec_id, avg_distance FROM {greedy_selection("coreset", 6, "label")}
"""

DIVERSE_SHORTLISTS = f"""
SELECT g AS list_id, step, id AS vec_id, avg_distance FROM {greedy_selection(SHORTLIST_MEMBERS, 5, "list_id")}
"""

DIVERSITY_SWEEP = " UNION ALL ".join(f"""
    SELECT {k} AS k, {n_buckets} AS n_buckets, coalesce(max(n_points), 0) AS n_coreset,
           max(avg_distance) AS avg_distance
    FROM {greedy_selection(traversal(FEATURES, f"step <= {k}", bucket("id", n_buckets)), k)}
    """ for k in (4, 8, 16) for n_buckets in (16, 32, 64))
