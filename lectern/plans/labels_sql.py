"""Reference SQL (DuckDB) for the classifier-run queries."""

from lectern.plans.common_sql import RESOLVED_CTE, strip

DECODE_LABEL_SQL = """
SELECT class_index, CASE class_index WHEN 0 THEN 'got' WHEN 1 THEN 'lotr' WHEN 2 THEN 'hp' END AS label
FROM (SELECT DISTINCT class_index FROM text_predictions)
"""

RESOLVED_PREDICTIONS_SQL = f"WITH {RESOLVED_CTE} SELECT * FROM resolved"

LABEL_CHANGES_BETWEEN_LOADS_SQL = f"""
WITH {RESOLVED_CTE}
SELECT b.load_id, b.id, a.universo_literario AS old_label, b.universo_literario AS new_label
FROM resolved a JOIN resolved b ON a.id = b.id AND b.load_id = a.load_id + 1
WHERE a.universo_literario IS DISTINCT FROM b.universo_literario
"""

TEXT_LABEL_HISTORY_SQL = f"""
WITH {RESOLVED_CTE},
earlier AS (SELECT a.id, a.load_id, a.universo_literario, max(b.load_id) AS other
            FROM resolved a LEFT JOIN resolved b ON a.id = b.id AND b.load_id < a.load_id
                 AND a.universo_literario IS DISTINCT FROM b.universo_literario GROUP BY ALL)
SELECT e.id, e.load_id, e.universo_literario, min(r.load_id) AS changed_load_id
FROM earlier e JOIN resolved r ON r.id = e.id AND r.load_id <= e.load_id AND r.load_id > coalesce(e.other, -1)
GROUP BY ALL
"""

LABEL_DISTRIBUTION_BY_LOAD_SQL = f"""
WITH {RESOLVED_CTE}
SELECT load_id, universo_literario, count(*) AS n_texts,
       count(*) / sum(count(*)) OVER (PARTITION BY load_id) AS share
FROM resolved GROUP BY load_id, universo_literario
"""

USABLE_LABELS_CTE = f"""
ul AS (SELECT id, lower({strip('universo_literario')}) AS label, labeled_at FROM text_labels
       WHERE lower({strip('universo_literario')}) IN ('got', 'lotr', 'hp')),
ul_last AS (SELECT * FROM ul QUALIFY labeled_at = max(labeled_at) OVER (PARTITION BY id)),
usable AS (SELECT id, min(label) AS label FROM ul_last GROUP BY id HAVING count(DISTINCT label) = 1)
"""

PREDICTION_ACCURACY_BY_LOAD_SQL = f"""
WITH {RESOLVED_CTE}, {USABLE_LABELS_CTE},
j AS (SELECT r.load_id, count(*) AS n_labeled,
             count(*) FILTER (WHERE r.universo_literario = u.label) AS n_correct
      FROM resolved r JOIN usable u USING (id) GROUP BY r.load_id)
SELECT l.load_id, coalesce(j.n_labeled, 0) AS n_labeled, coalesce(j.n_correct, 0) AS n_correct,
       CASE WHEN coalesce(j.n_labeled, 0) = 0 THEN NULL ELSE j.n_correct / j.n_labeled END AS accuracy
FROM (SELECT DISTINCT load_id FROM text_predictions) l LEFT JOIN j USING (load_id)
"""

ORACLES = {
}
