"""Entity names: normalisation, quality, and mentions in the clean texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import TOKEN_PATTERN, normalize_name, word_tokens
from lectern.operators import dedup, entities, network, readership
from lectern.operators.snapshots import deltas_by_load
from lectern.operators.votes import plurality
from lectern.session import cut_lineage
from lectern.sources.tables import read_source

# Prefix of the per-entity flag columns, so names like TEXT or ID never clash.
FLAG_PREFIX = "entity_"
# A dictionary larger than this is not collected to build flag columns.
MAX_FLAG_COLUMNS = 10_000


def _names(spark: SparkSession, base: str) -> DataFrame:
    return read_source(spark, base, "entity_names")


def normalize_entity_names(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw line with its normalised form (stripped, upper-cased)."""
    n = _names(spark, base).select("name").distinct()
    return n.select("name", normalize_name("name").alias("normalized"))


def clean_entities(spark: SparkSession, base: str) -> DataFrame:
    """The accumulated entity list: one row per normalised non-blank name, lineage of its first load."""
    return dedup.clean_entities(_names(spark, base))


def entity_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per load: lines, blanks, repeats, case/space variants, names and column clashes."""
    en = _names(spark, base).withColumn("_n", normalize_name("name"))
    per_raw = en.groupBy("load_id", "name", "_n").agg(F.count(F.lit(1)).alias("_c"))
    per_norm = per_raw.groupBy("load_id", "_n").agg(F.count(F.lit(1)).alias("_raw"))
    lines = en.groupBy("load_id").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum((F.col("_n") == "").cast("int")).alias("blank_lines"))
    raw = per_raw.groupBy("load_id").agg(F.count(F.lit(1)).alias("_distinct"))
    reserved = [r.upper() for r in entities.RESERVED_COLUMNS]
    names = per_norm.where(F.col("_n") != "").groupBy("load_id").agg(
        F.sum((F.col("_raw") >= 2).cast("int")).alias("variant_groups"),
        F.count(F.lit(1)).alias("names"),
        F.sum(F.upper("_n").isin(*reserved).cast("int")).alias("clashes"))
    out = lines.join(raw, "load_id").join(names, "load_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select("load_id", z("lines").alias("lines"), z("blank_lines").alias("blank_lines"),
                      (F.col("lines") - F.col("_distinct")).cast("bigint").alias("repeated_lines"),
                      z("variant_groups").alias("variant_groups"), z("names").alias("names"),
                      z("clashes").alias("clashes"))


def snapshot_delta_entities(spark: SparkSession, base: str) -> DataFrame:
    """Per load, distinct raw entity lines absent from the previous load."""
    return deltas_by_load(_names(spark, base), ["name"])


def _mentions(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    clean = dedup.clean_texts(read_source(spark, base, "book_texts"))
    names = dedup.clean_entities(_names(spark, base))
    return clean, names, entities.entity_mentions(clean, names)


def entity_mentions(spark: SparkSession, base: str) -> DataFrame:
    """(clean text id, entity name) for every whole-word, case-insensitive mention."""
    return _mentions(spark, base)[2]


def entity_mentions_array(spark: SparkSession, base: str) -> DataFrame:
    """Every clean text with the sorted list of entity names it mentions."""
    clean, _, m = _mentions(spark, base)
    return entities.mention_arrays(clean, m)


def entity_mention_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every clean entity name with the number of clean texts mentioning it (0 included)."""
    _, names, m = _mentions(spark, base)
    counts = m.groupBy("entity").agg(F.count(F.lit(1)).alias("n_texts"))
    out = names.select(F.col("name").alias("entity")).join(counts, "entity", "left")
    return out.select("entity", F.coalesce("n_texts", F.lit(0)).cast("bigint").alias("n_texts"))


def entity_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of names mentioned by the same clean text, with the number of such texts."""
    clean, _, m = _mentions(spark, base)
    return entities.cooccurrence(entities.mention_arrays(clean, m))


def entity_prominence(spark: SparkSession, base: str) -> DataFrame:
    """Names ranked by their standing among the names they appear with, not by how often they appear."""
    return network.prominence(entity_cooccurrence(spark, base))


def readers_by_entity(spark: SparkSession, base: str) -> DataFrame:
    """Total readers of the texts mentioning each entity name (0 when none were read)."""
    bt = read_source(spark, base, "book_texts")
    clean = dedup.clean_texts(bt)
    names = dedup.clean_entities(_names(spark, base))
    m = entities.entity_mentions(clean, names)
    hourly = readership.hourly_readers(read_source(spark, base, "text_reads"))
    per_text = readership.attribute_to_texts(hourly, dedup.text_id_map(bt, clean)).groupBy("id").agg(
        F.sum("readers").alias("readers"))
    g = m.join(per_text, "id").groupBy("entity").agg(
        F.sum("readers").alias("readers"), F.count(F.lit(1)).alias("n_texts"))
    out = names.select(F.col("name").alias("entity")).join(g, "entity", "left")
    return out.select("entity", F.coalesce("readers", F.lit(0)).cast("bigint").alias("readers"),
                      F.coalesce("n_texts", F.lit(0)).cast("bigint").alias("n_texts"))


def _flag_names(names: DataFrame) -> list[str]:
    n = names.select("name").limit(MAX_FLAG_COLUMNS + 1).collect()
    if len(n) > MAX_FLAG_COLUMNS:
        raise ValueError(f"more than {MAX_FLAG_COLUMNS} entity names; use entity_mentions instead")
    return sorted(r[0] for r in n)


def entity_flags_wide(spark: SparkSession, base: str) -> DataFrame:
    """Enriched texts with one boolean column per clean entity name, true when mentioned."""
    from lectern.plans.gold import enriched_texts
    enriched = enriched_texts(spark, base)
    clean, names, m = _mentions(spark, base)
    arrays = entities.mention_arrays(clean, m).select("id", "entities")
    wide = enriched.join(arrays, "id", "left")
    flags = entities.add_flag_columns(
        wide, _flag_names(names), lambda n: F.coalesce(F.array_contains("entities", n), F.lit(False)),
        prefix=FLAG_PREFIX)
    return flags.drop("entities")


def entity_flags_literal(spark: SparkSession, base: str) -> DataFrame:
    """Enriched texts with one always-false column per clean entity name: the flag layout without values."""
    from lectern.plans.gold import enriched_texts
    names = dedup.clean_entities(_names(spark, base))
    return entities.add_flag_columns(enriched_texts(spark, base), _flag_names(names),
                                     lambda n: F.lit(False), prefix=FLAG_PREFIX)


def entity_first_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Per clean entity name: the load that first listed it, the load of the first clean text
    mentioning it (NULL when none does), and how many clean texts mention it."""
    clean, names, m = _mentions(spark, base)
    per_name = (m.join(clean.select("id", "first_load_id"), "id")
                 .groupBy("entity").agg(F.min("first_load_id").alias("first_mention_load_id"),
                                        F.count(F.lit(1)).alias("n_texts")))
    out = names.select(F.col("name").alias("entity"), "first_load_id").join(per_name, "entity", "left")
    return out.select("entity", "first_load_id", "first_mention_load_id",
                      F.coalesce("n_texts", F.lit(0)).cast("bigint").alias("n_texts"))


def label_entity_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Clean texts whose entities belong to another universe than their label says.

    An entity is at home where most labelled texts that mention it are, a text
    where most of its entities with a home are; a tie decides nothing.
    """
    from lectern.plans.gold import dim_text_current
    labels = cut_lineage(dim_text_current(spark, base).select("id", "universo_literario"))
    mentions = cut_lineage(_mentions(spark, base)[2])
    homes = plurality(mentions.join(labels, "id"), "entity", "universo_literario").select("entity", F.col("winner").alias("home"))
    votes = plurality(mentions.join(homes, "entity"), "id", "home")
    return (labels.join(votes, "id").where(F.col("winner").isNotNull() & ~F.col("winner").eqNullSafe(F.col("universo_literario")))
            .select("id", "universo_literario", F.col("winner").alias("suggested"), F.col("n_winner").alias("n_suggested"),
                    F.col("n_votes").alias("n_entities")))


def missing_entity_names(spark: SparkSession, base: str) -> DataFrame:
    """Words that clean texts write only with a capital and that no entity name has, with the number of such texts.

    Spellings that start with a capital and go on with a small letter speak
    for a name, those that start with a small letter against it; others, such as
    all capitals, say nothing.
    """
    clean, names = dedup.clean_texts(read_source(spark, base, "book_texts")), dedup.clean_entities(_names(spark, base))
    spellings = F.array_distinct(F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0))
    kind = lambda w, named: F.struct(F.upper(w).alias("word"), F.lit(named).alias("named"))
    as_name = F.transform(F.filter("spellings", lambda w: w.rlike(r"^\p{Lu}.*\p{Ll}")), lambda w: kind(w, True))
    as_word = F.transform(F.filter("spellings", lambda w: w.rlike(r"^\p{Ll}")), lambda w: kind(w, False))
    words = clean.select(spellings.alias("spellings")).select(F.inline(F.array_distinct(F.concat(as_name, as_word))))
    listed = names.select(F.explode(word_tokens("name")).alias("word")).distinct()
    return (words.groupBy("word").agg(F.count_if("named").alias("n_texts"), F.every("named").alias("always"))
            .where("always").join(listed, "word", "left_anti").select(F.col("word").alias("name"), "n_texts"))
