"""DuckDB SQL fragments shared by the reference queries. They implement the definitions directly, without optimizations."""


def split_words(text_column: str = "text") -> str:
    """Build an expression that splits ``text_column`` into a list of words."""
    trimmed = f"rtrim({text_column}, ' ')"
    return f"(CASE WHEN {text_column} = '' OR {trimmed} <> '' THEN string_split({trimmed}, ' ') ELSE [] END)"


def explode_words(table: str) -> str:
    """Build a subquery with one row per word occurrence, keeping the document's other columns."""
    return f"(SELECT * EXCLUDE (text), unnest({split_words()}) AS word FROM {table})"


def points(table: str, id_column: str, width: int, vector_column: str = "v") -> str:
    """Build a subquery that selects rows with a valid vector as ``id, v`` plus their other columns."""
    return f"""(
        SELECT {id_column} AS id, {vector_column}::DOUBLE[] AS v, * EXCLUDE ({vector_column}) FROM {table}
        WHERE len({vector_column}) = {width} AND len(list_filter({vector_column}, lambda x: isfinite(x))) = {width})"""


PICKUPS = points("pickups", "point_id", 2)
STATIONS = points("stations", "station_id", 2)
FEATURES = points("feature_vectors", "vec_id", 32)
PROBES = points("probe_vectors", "probe_id", 32)
EMBEDDINGS = points("embeddings", "vec_id", 64, "embedding")
SHORTLIST_MEMBERS = (
    f"(SELECT DISTINCT list_id, id, v FROM shortlists JOIN {FEATURES} USING (vec_id))"
)


def squared_distance(a: str = "a.v", b: str = "b.v") -> str:
    """Build an expression for the squared Euclidean distance between two vectors, summed left to right."""
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda z: (z[1] - z[2]) * (z[1] - z[2])))"


def pairs(source: str, group_key: str = "0") -> str:
    """Build a self-join returning ``g, i, j, d2`` for every pair of points with the same ``group_key``."""
    return f"""(
        WITH grouped AS (SELECT {group_key} AS g, id, v FROM {source})
        SELECT a.g, a.id AS i, b.id AS j, {squared_distance()} AS d2
        FROM grouped a JOIN grouped b ON a.g IS NOT DISTINCT FROM b.g AND a.id < b.id)"""


def nearest_center(source: str, centers: str, center_key: str = "id") -> str:
    """Build a subquery that adds each point's nearest ``center`` (its ``center_key``) and squared distance ``min_d2``."""
    return f"""(
        SELECT p.*, best.center, best.min_d2 FROM {source} p JOIN (
            SELECT a.id, min({{'min_d2': {squared_distance()}, 'center': b.{center_key}}}) AS best
            FROM {source} a, {centers} b GROUP BY a.id) USING (id))"""


def traversal(
    source: str, continue_condition: str, group_key: str = "0", min_d2: str = "NULL"
) -> str:
    """Build a subquery for each group's farthest-first traversal: ``g, step, id, v, gap``.

    A point remains a candidate while ``continue_condition`` is true.
    """
    is_farthest = "row_number() OVER (PARTITION BY g ORDER BY d2 DESC, id) = 1"
    return f"""(
        WITH RECURSIVE walk(g, step, id, v, d2, picked) AS (
            SELECT *, {is_farthest} FROM (SELECT {group_key} AS g, 1 AS step, id, v, {min_d2}::DOUBLE AS d2 FROM {source})
            UNION ALL
            SELECT *, {is_farthest} FROM (
                SELECT a.g, a.step + 1 AS step, a.id, a.v, least(a.d2, {squared_distance()}) AS d2
                FROM walk a JOIN walk b ON a.g IS NOT DISTINCT FROM b.g
                WHERE b.picked AND NOT a.picked)
            WHERE {continue_condition})
        SELECT g, step, id, v, sqrt(d2) AS gap FROM walk WHERE picked)"""


def bucket(id_column: str, n_buckets: int | str) -> str:
    """Build an expression for ``id_column`` modulo ``n_buckets``. The result is always non-negative."""
    return f"(({id_column} % {n_buckets} + {n_buckets}) % {n_buckets})::INT"


def greedy_selection(source: str, k: int, group_key: str = "0") -> str:
    """Build a subquery that greedily selects each group's farthest pairs: ``g, step, id, n_points, avg_distance``.

    The selection is padded up to ``k`` points with the smallest unselected ids.
    """
    return f"""(
        WITH RECURSIVE candidates AS MATERIALIZED (SELECT {group_key} AS g, id, v FROM {source}),
        edges AS MATERIALIZED {pairs("candidates", "g")},
        listed AS (SELECT g, list(id ORDER BY id) AS ids FROM candidates GROUP BY g),
        matching(g, used) AS (
            SELECT g, CASE WHEN len(ids) <= {k} THEN ids ELSE [] END FROM listed
            UNION ALL
            SELECT m.g, any_value(used) || min({{'rank': -d2, 'ends': [i, j]}}).ends
            FROM matching m JOIN edges e ON m.g IS NOT DISTINCT FROM e.g
            WHERE len(used) + 2 <= {k} AND i NOT IN used AND j NOT IN used GROUP BY m.g),
        chosen AS (
            SELECT m.g, len(ids) AS n_points, (used || list_filter(ids, lambda x: x NOT IN used))[:{k}] AS picks
            FROM matching m JOIN listed ON m.g IS NOT DISTINCT FROM listed.g
            QUALIFY len(used) = max(len(used)) OVER (PARTITION BY m.g))
        SELECT g, generate_subscripts(picks, 1)::INT AS step, unnest(picks) AS id, n_points,
               (SELECT avg(sqrt(d2)) FROM edges e
                WHERE e.g IS NOT DISTINCT FROM chosen.g AND i IN picks AND j IN picks) AS avg_distance
        FROM chosen)"""
