"""Queries of the warehouse: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the delivered tables (``book_texts``, ``text_reads``,
``entity_names``, ``text_labels``, ``text_predictions``), one Parquet
dataset each.
"""
