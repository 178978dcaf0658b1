"""Structured Streaming jobs: file streams processed with ``foreachBatch``.

State lives in versioned Parquet tables (one folder per micro-batch), not
in the state store: a micro-batch reads the newest version older than its
own epoch and writes its own version, so a replayed epoch recomputes the
same folder and a restart from the checkpoint continues where it stopped.
"""
