"""Find secrets in every version of every file, scanning equal contents once.

Contents are addressed by their SHA-256.  A ledger records which rule versions
have scanned which content and what they found, so a later run scans only new
contents, and old ones only for new or changed rules.  Findings are joined
back to every path that holds the content.  DataFrame functions only.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has ``least`` characters; raise ``version`` on any change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Optional headers, at least a line of base64 and the end marker; text that only names the marker isn't a key.
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+(?:[A-Za-z-]+: [^\r\n]*\s+){0,4}[A-Za-z0-9+/=]{40,}[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
         version=2),
)
SPANS = "array<struct<start:int,end:int>>"
MASK = "[SECRET]"


def find_spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches, leftmost first and without overlap, in code points.

    The text between matches comes from a split by the same pattern, and the
    lengths of both give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["m"])
        size = F.length(F.regexp_extract(x["m"], rule.pattern, rule.group)) if rule.group else F.length(x["m"])
        one = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(size >= rule.least, F.concat(acc["spans"], one)).otherwise(acc["spans"]).alias("spans"))

    zipped = F.zip_with(found, between, lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))
    spans = F.aggregate(F.filter(zipped, lambda x: x["m"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
                        step, lambda acc: acc["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def scan(versions: DataFrame, ledger: str, path: str = "path", content: str = "content",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return each row's address and findings.

    Every row of ``versions`` is one version of one path.  Result: ``path``,
    ``blob`` and ``findings``, an array of (start, kind number, end) in order,
    empty where there is none.  NULL content counts as empty; equal rows stay.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(content), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        unseen = F.size(F.array_except(F.array(*[F.lit(r.name) for r in rules]), F.col("seen"))) > 0
        blobs = blobs.where(unseen)
    else:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    new = [F.when(~F.array_contains("seen", r.name), F.struct(F.lit(r.name).alias("rule"), find_spans(F.col("text"), r).alias("spans")))
           for r in rules]
    (blobs.select("blob", F.explode(F.array_compact(F.array(*new))).alias("x")).select("blob", "x.rule", "x.spans")
     .write.mode("append").parquet(ledger))

    number = F.array_position(F.array(*[F.lit(r.name) for r in rules]), F.col("rule")).cast("int")
    found = (spark.read.parquet(ledger).where(F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0))
             .dropDuplicates(["blob", "rule"]).withColumn("kind", number)
             .select("blob", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("kind").alias("kind"), s["end"].alias("end"))).alias("f"))
             .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("f"))).alias("findings")))
    paths = versions.select(F.col(path).alias("path"), F.sha2(text, 256).alias("blob"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return paths.join(found, "blob", "left").select("path", "blob", F.coalesce("findings", none).alias("findings"))


def spans_text(findings: Column, kinds: int | None = None, rules: tuple[Rule, ...] = RULES) -> Column:
    """``kind:start:end`` of the findings, comma-joined; only those of the first ``kinds`` rules if given."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    kept = findings if kinds is None else F.filter(findings, lambda f: f["kind"] <= kinds)
    return F.array_join(F.transform(kept, lambda f: F.concat_ws(":", F.element_at(names, f["kind"]), f["start"], f["end"])), ",")


def redact(text: Column, findings: Column, mask: str = MASK) -> Column:
    """The text with every finding replaced by ``mask``; overlapping ones become one."""
    def step(acc: Column, f: Column) -> Column:
        after = F.greatest(acc["at"], f["end"])
        more = F.concat(acc["out"], F.substring(text, acc["at"] + 1, f["start"] - acc["at"]), F.lit(mask))
        return F.struct(after.alias("at"), F.when(f["start"] >= acc["at"], more).otherwise(acc["out"]).alias("out"))

    done = F.aggregate(findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(findings) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)


def fresh_ledger(root: str) -> str:
    """A ledger of its own under ``root`` for one stand-alone scan."""
    return f"{root}/secret-ledger-{uuid.uuid4().hex[:12]}"
