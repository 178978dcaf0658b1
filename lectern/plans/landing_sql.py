"""Reference SQL (DuckDB) for the landing queries."""

QUARANTINE_REPORT_SQL = """
WITH t AS (
  SELECT load_id, 'texts' AS source, 'null_text' AS rule, count(*) FILTER (WHERE text IS NULL) AS n_rows
  FROM book_texts GROUP BY load_id
  UNION ALL
  SELECT load_id, 'texts', 'bad_id', count(*) FILTER (WHERE NOT coalesce(regexp_full_match(id, '[0-9a-f]{40}'), false))
  FROM book_texts GROUP BY load_id
  UNION ALL
  SELECT load_id, 'reads', 'null_datetime', count(*) FILTER (WHERE datetime IS NULL) FROM text_reads GROUP BY load_id
  UNION ALL
  SELECT load_id, 'reads', 'null_text_id', count(*) FILTER (WHERE text_id IS NULL) FROM text_reads GROUP BY load_id
  UNION ALL
  SELECT load_id, 'reads', 'null_readers', count(*) FILTER (WHERE readers IS NULL) FROM text_reads GROUP BY load_id
  UNION ALL
  SELECT load_id, 'reads', 'negative_readers', count(*) FILTER (WHERE readers < 0) FROM text_reads GROUP BY load_id)
SELECT load_id, source, rule, n_rows FROM t WHERE n_rows > 0
"""

VALID_TEXT = "text IS NOT NULL AND coalesce(regexp_full_match(id, '[0-9a-f]{40}'), false)"
VALID_READ = "datetime IS NOT NULL AND text_id IS NOT NULL AND readers IS NOT NULL AND readers >= 0"

LAND_TEXTS_SQL = f"SELECT id, text, etl_created_at, etl_source, load_id FROM book_texts WHERE {VALID_TEXT}"

LAND_READS_SQL = f"""
SELECT datetime, readers, text_id, etl_created_at, etl_source, load_id FROM text_reads WHERE {VALID_READ}
"""

LAND_ENTITIES_SQL = "SELECT name, etl_created_at, etl_source, load_id FROM entity_names"

LAND_SOURCES_SQL = f"""
WITH s AS (
  SELECT load_id, 'texts' AS source, count(*) AS rows_in, count(*) FILTER (WHERE {VALID_TEXT}) AS rows_landed
  FROM book_texts GROUP BY 1
  UNION ALL
  SELECT load_id, 'reads', count(*), count(*) FILTER (WHERE {VALID_READ}) FROM text_reads GROUP BY 1
  UNION ALL
  SELECT load_id, 'entities', count(*), count(*) FROM entity_names GROUP BY 1),
l AS (SELECT DISTINCT load_id FROM s),
g AS (SELECT l.load_id, x.source FROM l CROSS JOIN (VALUES ('texts'), ('reads'), ('entities')) x(source))
SELECT g.load_id, g.source, coalesce(s.rows_in, 0) AS rows_in, coalesce(s.rows_landed, 0) AS rows_landed,
       coalesce(s.rows_landed, 0) > 0 AS landed
FROM g LEFT JOIN s USING (load_id, source)
"""

INCREMENTAL_LOAD_RUN_SQL = f"""
WITH t AS (SELECT DISTINCT load_id, id, text FROM book_texts WHERE {VALID_TEXT}),
r AS (SELECT DISTINCT load_id, datetime, readers, text_id FROM text_reads WHERE {VALID_READ}),
e AS (SELECT DISTINCT load_id, name FROM entity_names),
d AS (
  SELECT c.load_id, 'texts' AS source, count(*) AS n FROM t c
  WHERE NOT EXISTS (SELECT 1 FROM t p WHERE p.load_id = c.load_id - 1 AND p.id = c.id AND p.text = c.text)
  GROUP BY 1
  UNION ALL
  SELECT c.load_id, 'reads', count(*) FROM r c
  WHERE NOT EXISTS (SELECT 1 FROM r p WHERE p.load_id = c.load_id - 1 AND p.datetime = c.datetime
                      AND p.readers = c.readers AND p.text_id = c.text_id)
  GROUP BY 1
  UNION ALL
  SELECT c.load_id, 'entities', count(*) FROM e c
  WHERE NOT EXISTS (SELECT 1 FROM e p WHERE p.load_id = c.load_id - 1 AND p.name = c.name)
  GROUP BY 1),
l AS (SELECT load_id FROM book_texts UNION SELECT load_id FROM text_reads UNION SELECT load_id FROM entity_names),
g AS (SELECT l.load_id, x.source FROM l CROSS JOIN (VALUES ('texts'), ('reads'), ('entities')) x(source))
SELECT g.load_id, g.source, coalesce(d.n, 0) AS delta_rows FROM g LEFT JOIN d USING (load_id, source)
"""

def _warehouse_run_sql() -> str:
    from lectern.plans.common_sql import ENTITY_CTE, GOLD_CTES, HOURLY_CTE

    return f"""
WITH {GOLD_CTES}, {HOURLY_CTE}, {ENTITY_CTE},
last AS (SELECT max(load_id) AS k FROM (SELECT load_id FROM book_texts UNION SELECT load_id FROM text_reads
                                         UNION SELECT load_id FROM entity_names))
SELECT 'bronze' AS layer, 'texts_current_load' AS table_name,
       (SELECT count(*) FROM book_texts WHERE {VALID_TEXT} AND load_id = (SELECT k FROM last)) AS rows
UNION ALL SELECT 'bronze', 'reads_current_load',
       (SELECT count(*) FROM text_reads WHERE {VALID_READ} AND load_id = (SELECT k FROM last))
UNION ALL SELECT 'bronze', 'entities_current_load',
       (SELECT count(*) FROM entity_names WHERE load_id = (SELECT k FROM last))
UNION ALL SELECT 'silver', 'entities_clean', (SELECT count(*) FROM clean_entities)
UNION ALL SELECT 'silver', 'texts_clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'silver', 'texts_enriched', (SELECT count(*) FROM enriched WHERE load_id = (SELECT k FROM last))
UNION ALL SELECT 'silver', 'texts_stream', (SELECT count(*) FROM state)
UNION ALL SELECT 'gold', 'dim_text', (SELECT count(*) FROM dim)
UNION ALL SELECT 'gold', 'fact_reads', (SELECT count(*) FROM hourly)
"""


WAREHOUSE_RUN_SQL = _warehouse_run_sql()

ORACLES = {
    "warehouse_run": WAREHOUSE_RUN_SQL,
    "incremental_load_run": INCREMENTAL_LOAD_RUN_SQL,
}
