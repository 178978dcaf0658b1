"""Shared DuckDB fragments for the reference SQL of the queries.

These statements restate, in plain SQL over the delivered tables, what the
Spark queries compute; tests compare the two.
"""

from lectern.functions.text import WHITESPACE

# The whitespace set of strip_text as a DuckDB string expression.
WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def upper_full(x: str) -> str:
    """DuckDB upper-cases ß to ẞ; full Unicode mapping gives SS."""
    return f"replace(upper({x}), 'ẞ', 'SS')"


def utc_date(x: str) -> str:
    return f"CAST(({x} AT TIME ZONE 'UTC') AS DATE)"


TOKENS = r"'[\p{L}\p{N}]+'"

VALID_READS = ("datetime IS NOT NULL AND text_id IS NOT NULL AND readers IS NOT NULL "
               "AND readers >= 0")

HOURLY_CTE = f"""
hr_v AS (SELECT * FROM text_reads WHERE {VALID_READS}),
hr_last AS (SELECT etl_source, text_id, datetime, max(load_id) AS l FROM hr_v GROUP BY ALL),
hr_val AS (
  SELECT v.etl_source, v.text_id, v.datetime, max(v.readers) AS r
  FROM hr_v v JOIN hr_last x
    ON v.etl_source = x.etl_source AND v.text_id = x.text_id AND v.datetime = x.datetime AND v.load_id = x.l
  GROUP BY ALL),
hourly AS (SELECT text_id, datetime, CAST(sum(r) AS BIGINT) AS readers, count(*) AS n_files FROM hr_val GROUP BY ALL)
"""

CLEAN_CTE = f"""
ct_s AS (SELECT id, {strip('text')} AS text, load_id, etl_source, etl_created_at
         FROM book_texts WHERE text IS NOT NULL),
ct_r AS (SELECT *, row_number() OVER (PARTITION BY text ORDER BY load_id, id, etl_source) AS rn FROM ct_s),
clean AS (SELECT id, text, load_id AS first_load_id, etl_created_at, etl_source FROM ct_r WHERE rn = 1),
idmap AS (SELECT DISTINCT s.id, c.id AS kept_id FROM ct_s s JOIN clean c ON s.text = c.text)
"""

RESOLVED_CTE = """
rp AS (SELECT id, load_id, class_index, scored_at,
              row_number() OVER (PARTITION BY id, load_id ORDER BY scored_at DESC, class_index) AS rn
       FROM text_predictions),
resolved AS (SELECT id, load_id, class_index,
                    CASE class_index WHEN 0 THEN 'got' WHEN 1 THEN 'lotr' WHEN 2 THEN 'hp' END AS universo_literario,
                    scored_at
             FROM rp WHERE rn = 1)
"""

DELTA_TEXTS_CTE = """
dt AS (SELECT DISTINCT c.load_id, c.id, c.text FROM book_texts c
       WHERE NOT EXISTS (SELECT 1 FROM book_texts p
                         WHERE p.load_id = c.load_id - 1 AND p.id = c.id AND p.text IS NOT DISTINCT FROM c.text))
"""

ENRICH_CTE = """
enr AS (SELECT DISTINCT d.load_id, m.kept_id AS id FROM dt d JOIN idmap m ON m.id = d.id WHERE d.text IS NOT NULL),
enriched AS (SELECT e.load_id, e.id, c.text, c.etl_created_at, c.etl_source, r.universo_literario
             FROM enr e JOIN clean c ON c.id = e.id
             LEFT JOIN resolved r ON r.id = e.id AND r.load_id = e.load_id)
"""

STATE_CTE = """
st_first AS (SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id) = 1),
st_last AS (SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id DESC) = 1),
state AS (SELECT f.id, f.text, f.etl_created_at, f.etl_source, l.universo_literario
          FROM st_first f JOIN st_last l USING (id))
"""


def feed_cte(history: str) -> str:
    """Change feed of a label history ``history`` (load_id, id, universo_literario)."""
    return f"""
hist AS (SELECT load_id, id, universo_literario,
                lag(load_id) OVER w AS pl, lag(universo_literario) OVER w AS plab
         FROM {history} WINDOW w AS (PARTITION BY id ORDER BY load_id)),
feed AS (
  SELECT load_id, id, 'INSERT' AS change_action, false AS is_update, universo_literario FROM hist WHERE pl IS NULL
  UNION ALL
  SELECT load_id, id, 'DELETE', true, plab FROM hist
  WHERE pl IS NOT NULL AND plab IS DISTINCT FROM universo_literario
  UNION ALL
  SELECT load_id, id, 'INSERT', true, universo_literario FROM hist
  WHERE pl IS NOT NULL AND plab IS DISTINCT FROM universo_literario)
"""


DIM_CTE = """
eff AS (SELECT load_id, min(etl_created_at) AS effective_from FROM book_texts GROUP BY load_id),
ver AS (SELECT f.load_id, f.id, s.text, f.universo_literario
        FROM feed f JOIN state s USING (id) WHERE f.change_action = 'INSERT'),
dim AS (SELECT row_number() OVER (ORDER BY v.load_id, v.id) AS sk, v.id, v.text, v.universo_literario,
               e.effective_from,
               row_number() OVER (PARTITION BY v.id ORDER BY v.load_id DESC) = 1 AS is_effective,
               v.load_id
        FROM ver v JOIN eff e USING (load_id)),
loads AS (SELECT DISTINCT load_id FROM book_texts),
dim_asof AS (SELECT l.load_id, d.id, d.sk, d.universo_literario
         FROM loads l JOIN dim d ON d.load_id <= l.load_id
         QUALIFY row_number() OVER (PARTITION BY l.load_id, d.id ORDER BY d.load_id DESC) = 1)
"""

FACT_CTE = f"""
rd AS (SELECT DISTINCT c.load_id, c.text_id, c.datetime FROM text_reads c
       WHERE c.datetime IS NOT NULL AND c.text_id IS NOT NULL AND c.readers IS NOT NULL AND c.readers >= 0
         AND NOT EXISTS (SELECT 1 FROM text_reads p
                         WHERE p.load_id = c.load_id - 1
                           AND p.datetime IS NOT DISTINCT FROM c.datetime
                           AND p.readers IS NOT DISTINCT FROM c.readers
                           AND p.text_id IS NOT DISTINCT FROM c.text_id
                           AND p.__index_level_0__ IS NOT DISTINCT FROM c.__index_level_0__)),
lastl AS (SELECT text_id, datetime, max(load_id) AS L FROM rd GROUP BY ALL),
fact AS (SELECT a.sk AS text_sk, h.text_id, h.datetime, h.readers
         FROM hourly h LEFT JOIN lastl x USING (text_id, datetime)
         LEFT JOIN idmap m ON m.id = h.text_id
         LEFT JOIN dim_asof a ON a.load_id = x.L AND a.id = m.kept_id)
"""

GOLD_CTES = ",".join([CLEAN_CTE, RESOLVED_CTE, DELTA_TEXTS_CTE, ENRICH_CTE, STATE_CTE,
                      feed_cte("enriched"), DIM_CTE])

ENTITY_CTE = f"""
ce_n AS (SELECT {upper_full(strip('name'))} AS name, load_id, etl_created_at, etl_source FROM entity_names),
clean_entities AS (
  SELECT name, load_id AS first_load_id, etl_created_at, etl_source FROM ce_n WHERE name <> ''
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY load_id, etl_created_at, etl_source) = 1)
"""

MENTIONS_CTE = f"""
tt AS (SELECT id, list_transform(regexp_extract_all(text, {TOKENS}), lambda x: {upper_full('x')}) AS tok FROM clean),
ek AS (SELECT name, list_transform(regexp_extract_all(name, {TOKENS}), lambda x: {upper_full('x')}) AS tok
       FROM clean_entities),
ed AS (SELECT name, array_to_string(tok, ' ') AS key, len(tok) AS n FROM ek WHERE len(tok) > 0),
ns AS (SELECT DISTINCT n FROM ed),
gr AS (SELECT DISTINCT tt.id, array_to_string(tt.tok[r.i : r.i + ns.n - 1], ' ') AS key
       FROM tt CROSS JOIN ns
       CROSS JOIN LATERAL (SELECT unnest(range(1, len(tt.tok) - ns.n + 2)) AS i) r),
mentions AS (SELECT DISTINCT gr.id, ed.name AS entity FROM gr JOIN ed USING (key))
"""
