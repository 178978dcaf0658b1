"""Reference SQL (DuckDB) for the entity queries."""

from lectern.plans.common_sql import CLEAN_CTE, ENTITY_CTE, GOLD_CTES, HOURLY_CTE, MENTIONS_CTE, TOKENS, strip, upper_full

NORMALIZE_ENTITY_NAMES_SQL = f"""
SELECT name, {upper_full(strip('name'))} AS normalized FROM (SELECT DISTINCT name FROM entity_names)
"""

CLEAN_ENTITIES_SQL = f"WITH {ENTITY_CTE} SELECT * FROM clean_entities"

ENTITY_QUALITY_REPORT_SQL = f"""
WITH n AS (SELECT load_id, name, {upper_full(strip('name'))} AS nn FROM entity_names),
a AS (SELECT load_id, count(*) AS lines, count(*) FILTER (WHERE nn = '') AS blank_lines,
             count(*) - count(DISTINCT name) AS repeated_lines FROM n GROUP BY load_id),
g AS (SELECT load_id, nn, count(DISTINCT name) AS raw FROM n WHERE nn <> '' GROUP BY ALL),
b AS (SELECT load_id, count(*) FILTER (WHERE raw >= 2) AS variant_groups, count(*) AS names,
             count(*) FILTER (WHERE upper(nn) IN ('ID', 'TEXT', 'ETL_CREATED_AT', 'ETL_SOURCE', 'UNIVERSO_LITERARIO'))
               AS clashes
      FROM g GROUP BY load_id)
SELECT a.load_id, a.lines, a.blank_lines, a.repeated_lines, coalesce(b.variant_groups, 0) AS variant_groups,
       coalesce(b.names, 0) AS names, coalesce(b.clashes, 0) AS clashes
FROM a LEFT JOIN b USING (load_id)
"""

SNAPSHOT_DELTA_ENTITIES_SQL = """
SELECT DISTINCT c.load_id, c.name FROM entity_names c
WHERE NOT EXISTS (SELECT 1 FROM entity_names p WHERE p.load_id = c.load_id - 1 AND p.name IS NOT DISTINCT FROM c.name)
"""

_M = f"{CLEAN_CTE}, {ENTITY_CTE}, {MENTIONS_CTE}"

ENTITY_MENTIONS_SQL = f"WITH {_M} SELECT id, entity FROM mentions"

ENTITY_MENTIONS_ARRAY_SQL = f"""
WITH {_M}
SELECT c.id, coalesce(list_sort(list(m.entity) FILTER (WHERE m.entity IS NOT NULL)), []) AS entities,
       count(m.entity) AS n_entities
FROM clean c LEFT JOIN mentions m USING (id) GROUP BY c.id
"""

ENTITY_MENTION_COUNTS_SQL = f"""
WITH {_M}
SELECT e.name AS entity, count(m.id) AS n_texts FROM clean_entities e LEFT JOIN mentions m ON m.entity = e.name
GROUP BY e.name
"""

ENTITY_COOCCURRENCE_SQL = f"""
WITH {_M}
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS n_texts
FROM mentions a JOIN mentions b ON a.id = b.id AND a.entity < b.entity GROUP BY ALL
"""

READERS_BY_ENTITY_SQL = f"""
WITH {_M}, {HOURLY_CTE},
att AS (SELECT m.kept_id AS id, sum(h.readers) AS r FROM hourly h JOIN idmap m ON m.id = h.text_id GROUP BY 1)
SELECT e.name AS entity, CAST(coalesce(sum(att.r), 0) AS BIGINT) AS readers, count(att.id) AS n_texts
FROM clean_entities e LEFT JOIN mentions mn ON mn.entity = e.name LEFT JOIN att ON att.id = mn.id
GROUP BY e.name
"""

ENTITY_FIRST_MENTIONS_SQL = f"""
WITH {_M}
SELECT e.name AS entity, e.first_load_id, min(c.first_load_id) AS first_mention_load_id, count(c.id) AS n_texts
FROM clean_entities e LEFT JOIN mentions m ON m.entity = e.name LEFT JOIN clean c ON c.id = m.id
GROUP BY e.name, e.first_load_id
"""

LABEL_ENTITY_CONFLICTS_SQL = f"""
WITH {GOLD_CTES}, {ENTITY_CTE}, {MENTIONS_CTE},
lab AS (SELECT id, universo_literario AS l FROM dim WHERE is_effective),
hv AS (SELECT m.entity, lab.l, count(*) AS n FROM mentions m JOIN lab USING (id) WHERE lab.l IS NOT NULL GROUP BY ALL),
home AS (SELECT entity, max_by(l, n) AS home FROM hv JOIN (SELECT entity, max(n) AS n FROM hv GROUP BY ALL) USING (entity, n)
         GROUP BY entity HAVING count(*) = 1),
sv AS (SELECT m.id, home.home, count(*) AS n FROM mentions m JOIN home USING (entity) GROUP BY ALL),
sug AS (SELECT id, max_by(home, n) AS suggested, max(n) AS n_suggested
        FROM sv JOIN (SELECT id, max(n) AS n FROM sv GROUP BY ALL) USING (id, n) GROUP BY id HAVING count(*) = 1)
SELECT id, lab.l AS universo_literario, suggested, n_suggested, CAST((SELECT sum(n) FROM sv WHERE sv.id = sug.id) AS BIGINT) AS n_entities
FROM sug JOIN lab USING (id) WHERE suggested IS DISTINCT FROM lab.l
"""

MISSING_ENTITY_NAMES_SQL = f"""
WITH {CLEAN_CTE}, {ENTITY_CTE},
sp AS (SELECT id, unnest(list_distinct(regexp_extract_all(text, {TOKENS}))) AS w FROM clean),
wd AS (SELECT id, {upper_full('w')} AS name, regexp_matches(w, '^\\p{{Lu}}.*\\p{{Ll}}') AS named,
              regexp_matches(w, '^\\p{{Ll}}') AS common FROM sp),
known AS (SELECT {upper_full('x')} AS name FROM (SELECT unnest(regexp_extract_all(name, {TOKENS})) AS x FROM clean_entities))
SELECT name, count(DISTINCT id) FILTER (WHERE named) AS n_texts FROM wd WHERE name NOT IN (SELECT name FROM known)
GROUP BY name HAVING bool_or(named) AND NOT bool_or(common)
"""

ORACLES = {
    "label_entity_conflicts": LABEL_ENTITY_CONFLICTS_SQL, "missing_entity_names": MISSING_ENTITY_NAMES_SQL,
    "entity_first_mentions": ENTITY_FIRST_MENTIONS_SQL,
    "normalize_entity_names": NORMALIZE_ENTITY_NAMES_SQL,
    "clean_entities": CLEAN_ENTITIES_SQL,
    "entity_quality_report": ENTITY_QUALITY_REPORT_SQL,
    "snapshot_delta_entities": SNAPSHOT_DELTA_ENTITIES_SQL,
    "entity_mentions": ENTITY_MENTIONS_SQL,
    "entity_mentions_array": ENTITY_MENTIONS_ARRAY_SQL,
    "entity_mention_counts": ENTITY_MENTION_COUNTS_SQL,
    "entity_cooccurrence": ENTITY_COOCCURRENCE_SQL,
    "readers_by_entity": READERS_BY_ENTITY_SQL,
}
