"""Reference SQL (DuckDB) for the readership queries."""

from lectern.plans.common_sql import CLEAN_CTE, HOURLY_CTE, VALID_READS, utc_date

HOURLY_READERS_SQL = f"WITH {HOURLY_CTE} SELECT * FROM hourly"

SNAPSHOT_DELTA_READS_SQL = """
SELECT DISTINCT c.load_id, c.datetime, c.readers, c.text_id, c.__index_level_0__ FROM text_reads c
WHERE NOT EXISTS (SELECT 1 FROM text_reads p
                  WHERE p.load_id = c.load_id - 1
                    AND p.datetime IS NOT DISTINCT FROM c.datetime AND p.readers IS NOT DISTINCT FROM c.readers
                    AND p.text_id IS NOT DISTINCT FROM c.text_id
                    AND p.__index_level_0__ IS NOT DISTINCT FROM c.__index_level_0__)
"""

HOURLY_PROFILE_SQL = f"""
WITH {HOURLY_CTE},
g AS (SELECT CAST(hour(datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, CAST(sum(readers) AS BIGINT) AS readers
      FROM hourly GROUP BY 1)
SELECT hour_of_day, readers,
       CASE WHEN sum(readers) OVER () = 0 THEN NULL ELSE readers / sum(readers) OVER () END AS share
FROM g
"""

LATE_READS_SQL = f"""
WITH v AS (SELECT * FROM text_reads WHERE {VALID_READS}),
cut AS (SELECT load_id, max(datetime) AS cutoff FROM v GROUP BY load_id),
k AS (SELECT etl_source, text_id, datetime, min(load_id) AS first_load_id FROM v GROUP BY ALL)
SELECT k.etl_source, k.text_id, k.datetime, k.first_load_id,
       k.first_load_id - (SELECT min(c2.load_id) FROM cut c2 WHERE c2.cutoff >= k.datetime) AS loads_late
FROM k JOIN cut c ON c.load_id = k.first_load_id - 1
WHERE k.first_load_id > 1 AND k.datetime <= c.cutoff
"""

REVISED_READS_SQL = f"""
WITH v AS (SELECT etl_source, text_id, datetime, load_id, max(readers) AS r
           FROM text_reads WHERE {VALID_READS} GROUP BY ALL)
SELECT b.load_id, b.etl_source, b.text_id, b.datetime, a.r AS old_readers, b.r AS new_readers
FROM v a JOIN v b ON a.etl_source = b.etl_source AND a.text_id = b.text_id AND a.datetime = b.datetime
                 AND b.load_id = a.load_id + 1
WHERE a.r <> b.r
"""

READS_GROWTH_BY_LOAD_SQL = f"""
WITH v AS (SELECT * FROM text_reads WHERE {VALID_READS}),
k AS (SELECT load_id, etl_source, text_id, datetime, max(readers) AS r FROM v GROUP BY ALL),
s AS (SELECT load_id, count(*) AS rows, max(datetime) AS cutoff FROM v GROUP BY load_id),
t AS (SELECT load_id, count(*) AS report_keys, CAST(sum(r) AS BIGINT) AS readers FROM k GROUP BY load_id),
n AS (SELECT b.load_id, count(*) AS new_keys FROM k b
      WHERE NOT EXISTS (SELECT 1 FROM k a WHERE a.load_id = b.load_id - 1 AND a.etl_source = b.etl_source
                          AND a.text_id = b.text_id AND a.datetime = b.datetime)
      GROUP BY b.load_id)
SELECT s.load_id, s.rows, t.report_keys, s.cutoff, t.readers, coalesce(n.new_keys, 0) AS new_keys
FROM s JOIN t USING (load_id) LEFT JOIN n USING (load_id)
"""

READS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT load_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM text_reads) GROUP BY load_id),
o AS (SELECT load_id, count(*) AS orphan_rows FROM text_reads r
      WHERE text_id IS NOT NULL AND text_id NOT IN (SELECT id FROM book_texts) GROUP BY load_id),
sh AS (SELECT load_id, count(*) AS shared_keys FROM
         (SELECT load_id, text_id, datetime FROM text_reads WHERE text_id IS NOT NULL AND datetime IS NOT NULL
          GROUP BY ALL HAVING count(DISTINCT etl_source) >= 2) GROUP BY load_id),
b AS (SELECT load_id, count(*) AS rows,
             count(*) FILTER (WHERE readers IS NULL) AS null_readers,
             count(*) FILTER (WHERE text_id IS NULL) AS null_text_id,
             count(*) FILTER (WHERE datetime IS NULL) AS null_datetime,
             count(*) FILTER (WHERE readers < 0) AS negative_readers
      FROM text_reads GROUP BY load_id)
SELECT b.load_id, b.rows, b.rows - d.n_distinct AS repeat_rows, b.null_readers, b.null_text_id, b.null_datetime,
       b.negative_readers, coalesce(o.orphan_rows, 0) AS orphan_rows, coalesce(sh.shared_keys, 0) AS shared_keys
FROM b JOIN d USING (load_id) LEFT JOIN o USING (load_id) LEFT JOIN sh USING (load_id)
"""

ATTRIBUTED_CTE = f"""{HOURLY_CTE}, {CLEAN_CTE},
att AS (SELECT m.kept_id AS id, h.datetime, sum(h.readers) AS readers
        FROM hourly h JOIN idmap m ON m.id = h.text_id GROUP BY ALL)
"""

ORPHAN_READS_SQL = f"""
WITH {HOURLY_CTE}, {CLEAN_CTE}
SELECT text_id, count(*) AS n_hours, CAST(sum(readers) AS BIGINT) AS readers,
       min(datetime) AS first_hour, max(datetime) AS last_hour
FROM hourly WHERE text_id NOT IN (SELECT id FROM idmap) GROUP BY text_id
"""

TEXTS_WITHOUT_READS_SQL = f"""
WITH {ATTRIBUTED_CTE}
SELECT id, first_load_id FROM clean WHERE id NOT IN (SELECT id FROM att)
"""

DAILY_READERS_PER_TEXT_SQL = f"""
WITH {ATTRIBUTED_CTE}
SELECT id, {utc_date('datetime')} AS read_date, CAST(sum(readers) AS BIGINT) AS readers, count(*) AS n_hours
FROM att GROUP BY ALL
"""

ROLLING_7DAY_READERS_SQL = f"""
WITH {ATTRIBUTED_CTE},
d AS (SELECT id, {utc_date('datetime')} AS read_date, sum(readers) AS readers FROM att GROUP BY ALL)
SELECT a.id, a.read_date, CAST(sum(b.readers) AS BIGINT) AS readers_7d
FROM d a JOIN d b ON a.id = b.id AND b.read_date BETWEEN a.read_date - 6 AND a.read_date
GROUP BY a.id, a.read_date
"""

TEXT_READ_SPAN_SQL = f"""
WITH {ATTRIBUTED_CTE}
SELECT id, min(datetime) FILTER (WHERE readers > 0) AS first_read, max(datetime) FILTER (WHERE readers > 0) AS last_read,
       count(*) AS n_hours, CAST(sum(readers) AS BIGINT) AS readers
FROM att GROUP BY id
"""

PEAK_HOUR_PER_TEXT_SQL = f"""
WITH {ATTRIBUTED_CTE}
SELECT id, datetime AS peak_hour, CAST(readers AS BIGINT) AS peak_readers FROM att
QUALIFY row_number() OVER (PARTITION BY id ORDER BY readers DESC, datetime) = 1
"""

EXPORT_FILE_COVERAGE_SQL = f"""
WITH v AS (SELECT * FROM text_reads WHERE {VALID_READS}),
k AS (SELECT DISTINCT load_id, etl_source, text_id, datetime FROM v),
loads AS (SELECT DISTINCT load_id FROM v),
gone AS (SELECT p.load_id + 1 AS load_id, p.etl_source, count(*) AS vanished_keys FROM k p
         WHERE p.load_id + 1 IN (SELECT load_id FROM loads)
           AND NOT EXISTS (SELECT 1 FROM k c WHERE c.load_id = p.load_id + 1 AND c.etl_source = p.etl_source
                             AND c.text_id = p.text_id AND c.datetime = p.datetime)
         GROUP BY ALL),
cover AS (SELECT load_id, etl_source, count(*) AS rows, count(DISTINCT text_id) AS n_texts,
                 count(DISTINCT datetime) AS n_hours, min(datetime) AS first_hour, max(datetime) AS last_hour
          FROM v GROUP BY ALL)
SELECT load_id, etl_source, coalesce(c.rows, 0) AS rows, coalesce(c.n_texts, 0) AS n_texts,
       coalesce(c.n_hours, 0) AS n_hours, c.first_hour, c.last_hour,
       coalesce(g.vanished_keys, 0) AS vanished_keys
FROM cover c FULL JOIN gone g USING (load_id, etl_source)
"""

ORACLES = {
    "export_file_coverage": EXPORT_FILE_COVERAGE_SQL,
    "hourly_readers": HOURLY_READERS_SQL,
    "snapshot_delta_reads": SNAPSHOT_DELTA_READS_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "late_reads": LATE_READS_SQL,
    "revised_reads": REVISED_READS_SQL,
    "reads_growth_by_load": READS_GROWTH_BY_LOAD_SQL,
    "reads_quality_report": READS_QUALITY_REPORT_SQL,
    "orphan_reads": ORPHAN_READS_SQL,
    "texts_without_reads": TEXTS_WITHOUT_READS_SQL,
    "daily_readers_per_text": DAILY_READERS_PER_TEXT_SQL,
    "rolling_7day_readers": ROLLING_7DAY_READERS_SQL,
    "text_read_span": TEXT_READ_SPAN_SQL,
    "peak_hour_per_text": PEAK_HOUR_PER_TEXT_SQL,
}
