"""Secrets in texts that have many versions, each different text scanned once.

A text is known by its SHA-256 digest.  A ledger in a shared folder records, for
every digest and version of a rule, what the rule found, so a new run scans only
texts or rules that it has not seen.  Findings are joined back to every document
that holds the text.  Only built-in functions run here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER = "digest string, kind string, version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters; ``hint`` matches in every such text.

    Raise ``version`` with every change, so that texts are scanned again."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         r"(?i:password|passwd|secret|token|api_?key)"),
    # A run that is long enough can only begin where its first match begins, so the length is part of the pattern.
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24, r"[0-9a-f]{24}"),
)


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end, in characters, of the rule's matches from left to right.

    They follow from the lengths of the matches and of the pieces between them.
    """
    find = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    steps = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
                         F.transform(find(0), F.char_length).alias("size"), F.transform(find(rule.group), F.char_length).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:int>>")

    def step(done: Column, x: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + x["gap"]
        return F.when(x["size"].isNull(), done).otherwise(F.concat(done, F.array(F.struct(
            start.alias("start"), (start + x["size"]).alias("end"), x["value"].alias("value")))))

    found = F.aggregate(steps, none, step)
    kept = F.transform(F.filter(found, lambda x: x["value"] >= rule.least), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return F.when(F.regexp_like(text, F.lit(rule.hint)), kept).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans (start, kind, end; by start, then in the order of ``rules``), one row per row of ``docs``.

    ``ledger`` is a shared folder, empty or from earlier runs; this run adds what it scans.  Null texts count as
    empty.  ``docs`` has one row for each version of a document.
    """
    spark = docs.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        spark.createDataFrame([], LEDGER).write.parquet(ledger)
    wanted = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    seen = (spark.read.schema(LEDGER).parquet(ledger).groupBy("digest")
            .agg(F.collect_set(F.struct("kind", "version")).alias("seen")))

    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.sha2(text.cast("binary"), 256).alias("digest"), text.alias("text"))
    unseen = (texts.groupBy("digest").agg(F.first("text").alias("text")).join(seen, "digest", "left")
              .where(F.col("seen").isNull() | (F.size(F.array_except(wanted, "seen")) > 0)))
    new = lambda r: ~F.coalesce(F.array_contains("seen", F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))), F.lit(False))
    scans = F.array(*(F.when(new(r), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _spans(F.col("text"), r).alias("spans")))
                      for r in rules))
    unseen.select("digest", F.explode_outer(scans).alias("s")).where("s is not null").select("digest", "s.*").write.mode("append").parquet(ledger)

    order = F.create_map(*(x for k, r in enumerate(rules) for x in (F.lit(f"{r.kind} {r.version}"), F.lit(k))))
    place = F.try_element_at(order, F.concat_ws(" ", "kind", "version"))
    found = (spark.read.schema(LEDGER).parquet(ledger).where(F.size("spans") > 0).withColumn("place", place).where("place is not null")
             .groupBy("digest", "place", "kind").agg(F.first("spans").alias("spans"))
             .groupBy("digest").agg(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), F.col("place"), F.col("kind"), s["end"].alias("end"))))).alias("spans")))
    spans = F.transform(F.array_sort(F.coalesce("spans", F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>"))),
                        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("digest")).join(found, "digest", "left").select("doc_id", spans.alias("spans"))
