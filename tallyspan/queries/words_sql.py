"""DuckDB reference SQL defining the expected results of the word queries."""

from tallyspan.queries.shared_sql import explode_words, split_words

_CORPUS_WORDS = explode_words("corpus_lines")

DOCUMENT_COUNT = "SELECT count(*) AS n FROM corpus_lines"

TOKENIZE_DOCUMENTS = f"""
SELECT doc_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
FROM (SELECT doc_id, {split_words()} AS words FROM corpus_lines)
"""

DOCUMENT_TERM_COUNTS = (
    f"SELECT doc_id, word, count(*) AS n FROM {_CORPUS_WORDS} GROUP BY ALL"
)

WORD_COUNT = (
    f"SELECT word, count(*) AS n FROM {explode_words('documents')} GROUP BY word"
)

WORD_COUNT_PARTITIONED = (
    f"SELECT word, count(*) AS n FROM {_CORPUS_WORDS} GROUP BY word"
)

DISTINCT_WORD_COUNT = f"SELECT count(DISTINCT word) AS n FROM {_CORPUS_WORDS}"

AVERAGE_WORD_LENGTH = f"""
SELECT coalesce(sum(length(word)), 0)::BIGINT AS total_length, count(*) AS n_words,
       total_length // nullif(n_words, 0) AS avg_length
FROM (SELECT DISTINCT word FROM {_CORPUS_WORDS})
"""

VOCABULARY_BY_LANGUAGE = f"""
WITH sizes AS (SELECT lang, count(*) AS n_documents FROM documents GROUP BY lang),
counts AS (SELECT lang, word, count(*) AS n FROM {explode_words("documents")} GROUP BY ALL)
SELECT sizes.lang, n_documents, coalesce(sum(n), 0)::BIGINT AS n_tokens, count(word) AS n_words,
       coalesce(sum(length(word)), 0)::BIGINT AS total_length, total_length // nullif(n_words, 0) AS avg_length
FROM sizes LEFT JOIN counts ON sizes.lang IS NOT DISTINCT FROM counts.lang
GROUP BY sizes.lang, n_documents
"""

TOP_WORDS_BY_PUBLISHER = f"""
SELECT publisher, row_number() OVER (PARTITION BY publisher ORDER BY n DESC, word)::INT AS place, word, n
FROM (SELECT publisher, word, count(*) AS n FROM {_CORPUS_WORDS} GROUP BY ALL)
QUALIFY place <= 20
"""

WORD_LENGTH_DISTRIBUTION = f"""
SELECT length(word)::INT AS word_length, count(DISTINCT word) AS n_words, count(*) AS n_tokens
FROM {_CORPUS_WORDS} GROUP BY ALL
"""

WORD_COUNTS_BY_CLASS = f"""
SELECT label, word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY label) AS word_share
FROM {_CORPUS_WORDS} JOIN (SELECT DISTINCT record_id, label FROM class_records WHERE label IS NOT NULL) ON doc_id = record_id
GROUP BY label, word
"""

WORD_COUNT_MERGE = f"""
SELECT word, count(*) AS n, min(batch_no) AS first_batch, max(batch_no) AS last_batch FROM {_CORPUS_WORDS} GROUP BY word
"""

WORD_CLASS_MODEL = f"""
WITH training AS (
    SELECT doc_id, min(label) AS label FROM corpus_lines JOIN class_records ON doc_id = record_id
    GROUP BY doc_id HAVING count(DISTINCT label) = 1),
counts AS (SELECT label, word, count(*) AS c FROM {_CORPUS_WORDS} JOIN training USING (doc_id) GROUP BY ALL),
classes AS (
    SELECT label, ln(count(*) / (SELECT count(*) FROM training)) AS prior,
           (SELECT coalesce(sum(c), 0) FROM counts WHERE counts.label = training.label) AS t
    FROM training GROUP BY label),
others AS (SELECT doc_id FROM corpus_lines ANTI JOIN training USING (doc_id)),
known AS (SELECT doc_id, word, count(*) AS n FROM {_CORPUS_WORDS} SEMI JOIN counts USING (word) GROUP BY ALL),
scores AS (
    SELECT doc_id, label, prior + coalesce(sum(
               n * ln((10 * coalesce(c, 0) + 1) / (10 * t + (SELECT count(DISTINCT word) FROM counts)))), 0) AS score
    FROM others CROSS JOIN classes LEFT JOIN known USING (doc_id) LEFT JOIN counts USING (label, word)
    GROUP BY doc_id, label, prior)
SELECT doc_id, label AS predicted, score FROM scores
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score::DECIMAL(38, 9) DESC, label) = 1
"""
