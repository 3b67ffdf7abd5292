"""DuckDB reference SQL defining the expected results of the class queries."""

from tallyspan.queries.shared_sql import bucket

_LABELED = "(SELECT * FROM class_records WHERE label IS NOT NULL)"

_SUMMARY = """
    coalesce(sum(n), 0)::BIGINT AS n_records, count(*) AS n_classes,
    coalesce(string_agg('(' || label || ',' || n || ')', ' ' ORDER BY label), '') AS pairs,
    first(label ORDER BY n DESC, label) AS top_label, max(n) AS top_count
"""

PROJECT_LABELS = "SELECT label FROM class_records"

FILTER_LABEL = "SELECT record_id, label FROM class_records WHERE label <> 'Skaurskor'"

SPLIT_BY_LABEL = f"SELECT record_id, label, label = 'Skaurskor' AS kept FROM {_LABELED}"

BUCKET_BY_ID = (
    f"SELECT record_id, label, {bucket('record_id', 7)} AS bucket FROM class_records"
)

BUCKET_CLASS_COUNTS = f"SELECT {bucket('record_id', 7)} AS bucket, label, count(*) AS n FROM {_LABELED} GROUP BY ALL"

CLASS_COUNT = f"SELECT label, count(*) AS n FROM {_LABELED} GROUP BY label"

CLASS_COUNT_PARTITIONED = CLASS_COUNT

CLASS_COUNTS_SORTED = (
    f"SELECT label, n, row_number() OVER (ORDER BY label) AS place FROM ({CLASS_COUNT})"
)

CLASS_COUNT_SUMMARY = f"SELECT {_SUMMARY} FROM ({CLASS_COUNT})"

CLASS_SUMMARY_BY_SOURCE = f"""
SELECT source_name, {_SUMMARY}
FROM (SELECT source_name, label, count(*) AS n FROM {_LABELED} GROUP BY ALL) GROUP BY source_name
"""

MOST_FREQUENT_CLASS = f"{CLASS_COUNT} ORDER BY n DESC, label LIMIT 1"

MOST_FREQUENT_CLASS_BY_USER = """
SELECT user_id, first(event_type ORDER BY n DESC, event_type) AS top_label, max(n) AS top_count,
       sum(n)::BIGINT AS n_records
FROM (SELECT user_id, event_type, count(*) AS n FROM events GROUP BY ALL)
WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY user_id
"""

CLASS_LABEL_UPSERT = f"""
SELECT record_id, label, count(*) OVER (PARTITION BY label) AS class_size
FROM (SELECT record_id, first(label ORDER BY labeled_at DESC NULLS LAST, batch_no DESC, label) AS label
      FROM {_LABELED} GROUP BY record_id)
"""

BUCKET_SKEW_SWEEP = f"""
WITH choices AS (SELECT unnest([4, 7, 16, 31, 64, 127, 256]) AS n_buckets),
buckets AS (SELECT n_buckets, unnest(range(n_buckets))::INT AS bucket FROM choices),
sizes AS (
    SELECT n_buckets, {bucket("record_id", "n_buckets")} AS bucket, count(*) AS n
    FROM class_records, choices GROUP BY ALL)
SELECT n_buckets, max(n) AS max_size, min(coalesce(n, 0)) AS min_size,
       first(bucket ORDER BY n DESC NULLS LAST, bucket) AS fullest_bucket, max(n) * n_buckets / sum(n) AS skew
FROM buckets LEFT JOIN sizes USING (n_buckets, bucket) GROUP BY n_buckets HAVING count(n) > 0
"""
