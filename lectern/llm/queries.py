"""Corpus queries over the delivered tables, each a function of (spark, base_dir)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import (
    bpe, class_lm, fingerprint, hamming, language, manifest, mixing, near_dup, quality, secrets, url_filter, vector_codes,
    vector_search,
)
from lectern.session import cut_lineage, work_root

MIX_WEIGHTS = (3, 1, 2)
NEIGHBOURS = 10
SITE_RULES = (
    url_filter.site_rule("allow", "org"),
    url_filter.site_rule("block", "example.org", "/es/"),
    url_filter.site_rule("block", "example.org", "/en/1"),
    url_filter.site_rule("allow", "com", "/fr/"),
    url_filter.site_rule("block", "com", "/de/"),
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def remainder(key: str, n: int) -> Column:
    """A fixed share of documents by the checksum of their id, for held-out rows."""
    return F.crc32(F.col(key).cast("string")) % n


def tokenizer_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file's content, from the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts per kind, and all spans."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.fresh_ledger(work_root(spark)), "doc_id", "text")

    def of_kind(number: int) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == number)).cast("long")

    return found.select(F.col("path").alias("doc_id"), of_kind(1).alias("n_assign"), of_kind(2).alias("n_access"), of_kind(3).alias("n_hex"),
                        F.sha2(secrets.spans_text(F.col("findings"), 3), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("findings")).alias("spans"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the site rule that says so."""
    pages = table(spark, base, "pages").select("page_id", "url")
    rules = [*SITE_RULES, *(url_filter.word_rule("block", w) for w in url_filter.JUNK_WORDS)]
    site = F.when(~F.col("rule").startswith("*"), F.col("rule"))
    return url_filter.judge(pages, rules).select("page_id", "host", "path", site.alias("rule"), "verdict")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability of being good text, learnt from two thirds of the labels."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    weights = quality.fit(docs, table(spark, base, "labels").where(remainder("doc_id", 3) != 1))
    return quality.score(docs, weights).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_codes(spark: SparkSession, base: str) -> DataFrame:
    """The ten vectors nearest by binary code to every hundredth vector."""
    vectors = table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    codes = hamming.binary_codes(vectors).select("id", "code")
    return hamming.search(codes.where("id % 100 = 0"), codes, NEIGHBOURS).withColumnsRenamed({"query": "query_id", "id": "vec_id"})


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those that name theirs."""
    docs = table(spark, base, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(remainder("doc_id", 4) != 2), tokenizer_ranks())
    return language.identify(docs.drop("lang"), model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of it with its last quarter overwritten by the next, and how alike they are."""
    docs = table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("fingerprint", fingerprint.fingerprint_of("text"))
    pairs = (fingerprint.with_next(marked, "doc_id", {"text": "next_text", "fingerprint": "next_fingerprint"})
             .withColumn("edited", fingerprint.replace_tail(F.col("text"), F.col("next_text"))))
    return (pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         "fingerprint", "next_fingerprint", fingerprint.fingerprint_of("edited").alias("edited_fingerprint"))
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    fingerprint.likeness_of("fingerprint", "edited_fingerprint").alias("near_edited"),
                    fingerprint.likeness_of("fingerprint", "next_fingerprint").alias("near_next")))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids and the bytes they decode to, as digests."""
    ranks = tokenizer_ranks()
    ids = bpe.encode(table(spark, base, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode(ids, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is under a class-based model of six sevenths of them, and under word counts alone."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    model = class_lm.fit(docs.where(remainder("doc_id", 7) != 2))
    return class_lm.score(docs, model).select(
        "doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of documents, the first of each kept."""
    return near_dup.near_duplicates(table(spark, base, "documents"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    sized = table(spark, base, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(sized, MIX_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding as four bytes, how far that is from it, and the same summed up by label."""
    vectors = table(spark, base, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit(vectors)
    coded = cut_lineage(vector_codes.encode(vectors, books))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in a Merkle tree by source, and whether its proof still holds once some texts are lower-cased."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(remainder("doc_id", 5) == 0, manifest.leaf(*fields, lowered))
    leaves = table(spark, base, "documents").select("doc_id", "source", manifest.leaf(*fields, F.col("text")).alias("leaf"), tampered.alias("tampered"))
    return (manifest.build(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                    manifest.fold(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The twenty embeddings with the largest inner product with every twentieth."""
    vectors = table(spark, base, "embeddings").select("vec_id", "embedding")
    return vector_search.search(vectors.where("vec_id % 20 = 0"), vectors, 20)
