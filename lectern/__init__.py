"""lectern: an incremental book-excerpt warehouse on Apache Spark.

Raw deliveries of texts, entity names, readership exports and classifier runs
are landed into bronze snapshots, reduced to silver deltas, cleaned and
deduplicated, enriched with labels and entity mentions, merged into a keyed
state table with a change feed, and modelled as a type-2 text dimension and a
readership fact.  Everything is DataFrame code planned by Catalyst; state is
plain Parquet written under a caller-given root.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
