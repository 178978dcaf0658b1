"""Reference SQL (DuckDB) for enrichment, state, feed, dimension and fact queries."""

from lectern.plans.common_sql import (
    CLEAN_CTE, DELTA_TEXTS_CTE, DIM_CTE, ENRICH_CTE, FACT_CTE, GOLD_CTES, HOURLY_CTE, RESOLVED_CTE, STATE_CTE,
    feed_cte, utc_date,
)

ENRICH_TEXTS_SQL = f"WITH {CLEAN_CTE}, {RESOLVED_CTE}, {DELTA_TEXTS_CTE}, {ENRICH_CTE} SELECT * FROM enriched"

TEXTS_UPSERT_SQL = f"WITH {CLEAN_CTE}, {RESOLVED_CTE}, {DELTA_TEXTS_CTE}, {ENRICH_CTE}, {STATE_CTE} SELECT * FROM state"

TEXTS_CHANGE_FEED_SQL = f"WITH {GOLD_CTES} SELECT * FROM feed"

FILTER_CHANGES_SQL = f"""
WITH {GOLD_CTES} SELECT load_id, id, universo_literario, is_update FROM feed WHERE change_action = 'INSERT'
"""

DIM_TEXT_SCD2_SQL = f"""
WITH {GOLD_CTES} SELECT sk, id, text, universo_literario, effective_from, is_effective FROM dim
"""

DIM_TEXT_CURRENT_SQL = f"""
WITH {GOLD_CTES} SELECT id, sk, universo_literario, effective_from FROM dim WHERE is_effective
"""

DIM_TEXT_AS_OF_SQL = f"WITH {GOLD_CTES} SELECT load_id, id, sk, universo_literario FROM dim_asof"

RESCORE_CTE = """
rs_first AS (SELECT id, min(load_id) AS f FROM enriched GROUP BY id),
rs_grid AS (SELECT f.id, f.f, l.load_id FROM rs_first f JOIN (SELECT DISTINCT load_id FROM book_texts) l
            ON l.load_id >= f.f),
rescored AS (SELECT g.load_id, g.id, r.universo_literario FROM rs_grid g
             LEFT JOIN resolved r ON r.id = g.id AND r.load_id <= g.load_id AND r.load_id >= g.f
             QUALIFY row_number() OVER (PARTITION BY g.load_id, g.id ORDER BY r.load_id DESC NULLS LAST) = 1)
"""

RESCORE_TEXTS_SQL = f"""
WITH {CLEAN_CTE}, {RESOLVED_CTE}, {DELTA_TEXTS_CTE}, {ENRICH_CTE}, {RESCORE_CTE} SELECT * FROM rescored
"""

DIM_TEXT_RESCORED_SQL = f"""
WITH {CLEAN_CTE}, {RESOLVED_CTE}, {DELTA_TEXTS_CTE}, {ENRICH_CTE}, {STATE_CTE}, {RESCORE_CTE},
{feed_cte('rescored')}, {DIM_CTE}
SELECT sk, id, text, universo_literario, effective_from, is_effective FROM dim
"""

_FACT = f"{GOLD_CTES}, {HOURLY_CTE}, {FACT_CTE}"

FACT_READS_SQL = f"WITH {_FACT} SELECT * FROM fact"

_LABELLED = f"""{_FACT},
lf AS (SELECT f.*, d.universo_literario, coalesce(m.kept_id, f.text_id) AS tkey
       FROM fact f LEFT JOIN idmap m ON m.id = f.text_id LEFT JOIN dim d ON d.id = m.kept_id AND d.is_effective)
"""

DAILY_READERS_BY_LABEL_SQL = f"""
WITH {_LABELLED}
SELECT universo_literario, {utc_date('datetime')} AS read_date, CAST(sum(readers) AS BIGINT) AS readers,
       count(DISTINCT tkey) AS n_texts
FROM lf GROUP BY ALL
"""

FACT_PREFIX_CTE = f"""
cuts AS (SELECT load_id AS k FROM text_reads UNION SELECT load_id FROM book_texts),
pv AS (SELECT c.k, v.* FROM cuts c JOIN text_reads v ON v.load_id <= c.k
       WHERE v.datetime IS NOT NULL AND v.text_id IS NOT NULL AND v.readers IS NOT NULL AND v.readers >= 0),
p_last AS (SELECT k, etl_source, text_id, datetime, max(load_id) AS l FROM pv GROUP BY ALL),
p_val AS (SELECT v.k, v.etl_source, v.text_id, v.datetime, max(v.readers) AS r
          FROM pv v JOIN p_last x ON v.k = x.k AND v.etl_source = x.etl_source AND v.text_id = x.text_id
                                  AND v.datetime = x.datetime AND v.load_id = x.l
          GROUP BY ALL),
p_hourly AS (SELECT k, text_id, datetime, CAST(sum(r) AS BIGINT) AS readers FROM p_val GROUP BY ALL),
p_last_delta AS (SELECT c.k, d.text_id, d.datetime, max(d.load_id) AS L FROM cuts c JOIN rd d ON d.load_id <= c.k
                 GROUP BY ALL),
p_known AS (SELECT c.k, m.id, m.kept_id FROM cuts c
            JOIN (SELECT id, min(load_id) AS f FROM book_texts WHERE text IS NOT NULL GROUP BY id) t ON t.f <= c.k
            JOIN idmap m ON m.id = t.id),
p_fact AS (SELECT h.k, h.text_id, h.datetime, h.readers, a.sk AS text_sk
           FROM p_hourly h
           LEFT JOIN p_last_delta x ON x.k = h.k AND x.text_id = h.text_id AND x.datetime = h.datetime
           LEFT JOIN p_known kn ON kn.k = h.k AND kn.id = h.text_id
           LEFT JOIN dim_asof a ON a.load_id = x.L AND a.id = kn.kept_id)
"""

FACT_READS_CHANGE_FEED_SQL = f"""
WITH {_FACT}, {FACT_PREFIX_CTE},
pairs AS (SELECT n.k, n.text_id, n.datetime, n.readers, n.text_sk, o.readers AS old_readers,
                 o.text_sk AS old_sk, o.text_id IS NOT NULL AS had
          FROM p_fact n LEFT JOIN p_fact o ON o.k = n.k - 1 AND o.text_id = n.text_id AND o.datetime = n.datetime)
SELECT k AS load_id, text_id, datetime, 'INSERT' AS change_action, false AS is_update, readers, text_sk
FROM pairs WHERE NOT had
UNION ALL
SELECT k, text_id, datetime, 'DELETE', true, old_readers, old_sk FROM pairs
WHERE had AND (readers IS DISTINCT FROM old_readers OR text_sk IS DISTINCT FROM old_sk)
UNION ALL
SELECT k, text_id, datetime, 'INSERT', true, readers, text_sk FROM pairs
WHERE had AND (readers IS DISTINCT FROM old_readers OR text_sk IS DISTINCT FROM old_sk)
"""

TOP_TEXTS_BY_READERS_SQL = f"""
WITH {GOLD_CTES}, {HOURLY_CTE},
t AS (SELECT m.kept_id AS id, sum(h.readers) AS readers FROM hourly h JOIN idmap m ON m.id = h.text_id GROUP BY 1),
r AS (SELECT d.universo_literario,
             CAST(row_number() OVER (PARTITION BY d.universo_literario ORDER BY t.readers DESC, t.id) AS INTEGER) AS rank,
             t.id, CAST(t.readers AS BIGINT) AS readers
      FROM t JOIN dim d ON d.id = t.id AND d.is_effective AND d.universo_literario IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

TEXT_LENGTH_STATS_BY_LABEL_SQL = f"""
WITH {CLEAN_CTE}, {RESOLVED_CTE}, {DELTA_TEXTS_CTE}, {ENRICH_CTE}, {STATE_CTE}
SELECT universo_literario, count(*) AS n_texts, min(length(text)) AS min_chars, max(length(text)) AS max_chars,
       avg(length(text)) AS mean_chars
FROM state GROUP BY universo_literario
"""

ERASE_WITHDRAWN_TEXTS_SQL = f"""
WITH {GOLD_CTES},
delivery AS (SELECT max(load_id) AS l FROM book_texts WHERE text IS NOT NULL AND regexp_full_match(id, '[0-9a-f]{{40}}')),
files AS (SELECT text, count(*) AS n_files, bool_or(load_id = l) AS still FROM ct_s, delivery GROUP BY text)
SELECT c.id, f.n_files, (SELECT count(*) FROM dim d WHERE d.id = c.id) AS n_versions
FROM clean c JOIN files f USING (text) WHERE NOT f.still
"""

ORACLES = {
    "enrich_texts": ENRICH_TEXTS_SQL,
    "texts_upsert": TEXTS_UPSERT_SQL,
    "texts_change_feed": TEXTS_CHANGE_FEED_SQL,
    "filter_changes": FILTER_CHANGES_SQL,
    "dim_text_scd2": DIM_TEXT_SCD2_SQL,
    "dim_text_current": DIM_TEXT_CURRENT_SQL,
    "dim_text_as_of": DIM_TEXT_AS_OF_SQL,
    "rescore_texts": RESCORE_TEXTS_SQL,
    "dim_text_rescored": DIM_TEXT_RESCORED_SQL,
    "fact_reads": FACT_READS_SQL,
    "fact_reads_change_feed": FACT_READS_CHANGE_FEED_SQL,
    "daily_readers_by_label": DAILY_READERS_BY_LABEL_SQL,
    "top_texts_by_readers": TOP_TEXTS_BY_READERS_SQL,
    "text_length_stats_by_label": TEXT_LENGTH_STATS_BY_LABEL_SQL,
}
