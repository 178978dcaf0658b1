"""All reference SQL statements by query name."""

from lectern.plans import entities_sql, gold_sql, labels_sql, landing_sql, reads_sql, streams_sql, texts_sql

ORACLES: dict[str, str] = {
    **texts_sql.ORACLES, **reads_sql.ORACLES, **entities_sql.ORACLES, **labels_sql.ORACLES, **gold_sql.ORACLES,
    **landing_sql.ORACLES, **streams_sql.ORACLES,
}
