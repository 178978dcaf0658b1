"""The list of load ids in a delivery table.

Loads are deliveries (a handful per week), so the list is metadata, not
data: it is read from the ``load_id`` column alone and used to build
expressions over all loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def load_ids(*tables: DataFrame) -> list[int]:
    """Sorted distinct load ids over ``tables``."""
    seen: set[int] = set()
    for t in tables:
        seen.update(r[0] for r in t.select("load_id").distinct().collect() if r[0] is not None)
    return sorted(seen)
