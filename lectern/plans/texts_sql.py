"""Reference SQL (DuckDB) for the text-delivery queries."""

from lectern.plans.common_sql import CLEAN_CTE, TOKENS, strip, upper_full

STRIP_TEXT_SQL = f"SELECT load_id, etl_source, id, {strip('text')} AS text_stripped FROM book_texts"

CLEAN_TEXTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

TEXT_ID_MAP_SQL = f"WITH {CLEAN_CTE} SELECT id, kept_id FROM idmap"

DUPLICATE_TEXT_GROUPS_SQL = f"""
WITH {CLEAN_CTE}
SELECT kept_id, count(*) AS n_ids, list_sort(list(id)) AS ids FROM idmap GROUP BY kept_id HAVING count(*) >= 2
"""

TEXT_QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT *, {strip('text')} AS st FROM book_texts),
per_load AS (
  SELECT load_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
         count(*) FILTER (WHERE text IS NULL) AS null_text,
         count(*) FILTER (WHERE text IS NOT NULL AND st = '') AS blank_text,
         count(*) FILTER (WHERE text IS NOT NULL AND st <> text) AS outer_whitespace,
         count(*) FILTER (WHERE text IS NOT NULL AND sha1(text) <> id) AS id_mismatch
  FROM s GROUP BY load_id),
rep AS (SELECT load_id, count(*) AS repeated_ids FROM
          (SELECT load_id, id FROM book_texts GROUP BY ALL HAVING count(*) > 1) GROUP BY load_id),
dup AS (SELECT load_id, count(*) AS duplicate_groups FROM
          (SELECT load_id, st FROM s WHERE text IS NOT NULL AND st <> '' GROUP BY ALL HAVING count(DISTINCT id) >= 2)
        GROUP BY load_id)
SELECT p.load_id, p.rows, p.distinct_ids, p.null_text, p.blank_text, p.outer_whitespace, p.id_mismatch,
       coalesce(r.repeated_ids, 0) AS repeated_ids, coalesce(d.duplicate_groups, 0) AS duplicate_groups
FROM per_load p LEFT JOIN rep r USING (load_id) LEFT JOIN dup d USING (load_id)
"""

MERGE_KEY_CHECK_SQL = """
SELECT load_id, id, count(*) AS n_rows, count(DISTINCT text) AS n_texts
FROM book_texts GROUP BY load_id, id HAVING count(*) > 1
"""

SNAPSHOT_DELTA_TEXTS_SQL = """
SELECT DISTINCT c.load_id, c.id, c.text FROM book_texts c
WHERE NOT EXISTS (SELECT 1 FROM book_texts p
                  WHERE p.load_id = c.load_id - 1 AND p.id = c.id AND p.text IS NOT DISTINCT FROM c.text)
"""

SNAPSHOT_DELTA_LITERAL_SQL = """
SELECT DISTINCT c.load_id, c.id, c.text, c.etl_created_at, c.etl_source FROM book_texts c
WHERE NOT EXISTS (SELECT 1 FROM book_texts p
                  WHERE p.load_id = c.load_id - 1 AND p.id = c.id AND p.text IS NOT DISTINCT FROM c.text
                    AND p.etl_created_at IS NOT DISTINCT FROM c.etl_created_at
                    AND p.etl_source IS NOT DISTINCT FROM c.etl_source)
"""

SNAPSHOT_REMOVED_TEXTS_SQL = """
SELECT DISTINCT p.load_id + 1 AS load_id, p.id FROM book_texts p
WHERE p.load_id + 1 IN (SELECT load_id FROM book_texts)
  AND NOT EXISTS (SELECT 1 FROM book_texts c WHERE c.load_id = p.load_id + 1 AND c.id = p.id)
"""

TEXT_REVISIONS_SQL = f"""
WITH tok AS (SELECT load_id, id, list_transform(regexp_extract_all(text, {TOKENS}), lambda x: {upper_full('x')}) AS t
             FROM book_texts WHERE text IS NOT NULL),
ph AS (SELECT DISTINCT load_id, id, array_to_string(t[i : i + 4], ' ') AS p
       FROM tok CROSS JOIN LATERAL (SELECT unnest(range(1, len(t) - 3)) AS i)),
ids AS (SELECT DISTINCT load_id, id FROM book_texts),
new AS (SELECT p.load_id, p.id, p.p FROM ph p
        WHERE p.load_id > 1 AND NOT EXISTS (SELECT 1 FROM ids o WHERE o.load_id = p.load_id - 1 AND o.id = p.id)),
old AS (SELECT p.load_id + 1 AS load_id, p.id, p.p FROM ph p
        WHERE p.load_id + 1 IN (SELECT load_id FROM ids)
          AND NOT EXISTS (SELECT 1 FROM ids n WHERE n.load_id = p.load_id + 1 AND n.id = p.id)),
nn AS (SELECT load_id, id, count(*) AS n FROM new GROUP BY ALL),
no AS (SELECT load_id, id, count(*) AS n FROM old GROUP BY ALL),
both_ AS (SELECT new.load_id, new.id, old.id AS old_id, count(*) AS c FROM new JOIN old USING (load_id, p) GROUP BY ALL),
sim AS (SELECT b.load_id, b.id, b.old_id, b.c / (nn.n + no.n - b.c) AS similarity
        FROM both_ b JOIN nn USING (load_id, id) JOIN no ON no.load_id = b.load_id AND no.id = b.old_id)
SELECT * FROM sim WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY load_id, id ORDER BY similarity DESC, old_id) = 1
"""

ORACLES = {
    "text_revisions": TEXT_REVISIONS_SQL,
    "strip_text": STRIP_TEXT_SQL,
    "clean_texts": CLEAN_TEXTS_SQL,
    "text_id_map": TEXT_ID_MAP_SQL,
    "duplicate_text_groups": DUPLICATE_TEXT_GROUPS_SQL,
    "text_quality_report": TEXT_QUALITY_REPORT_SQL,
    "merge_key_check": MERGE_KEY_CHECK_SQL,
    "snapshot_delta_texts": SNAPSHOT_DELTA_TEXTS_SQL,
    "snapshot_delta_literal": SNAPSHOT_DELTA_LITERAL_SQL,
    "snapshot_removed_texts": SNAPSHOT_REMOVED_TEXTS_SQL,
}
