"""Documents that contain benchmark items, found by SimHash windows of the items' sizes.

Only built-in functions run here.  A window of a document is worth a look only
if it shares a run of ``shingle`` words with an item.  The scan of the texts asks
a bitmap of fixed size whether an item may have a run, a join then decides, and
a window of the item's size is laid over every match.  An item of fewer words is a
single run.  The windows' SimHash fingerprints are then looked up in an
index of the items' fingerprints: two fingerprints within ``radius`` bits agree
in at least one of radius + 1 blocks, so a join on equal blocks finds them all.

A similar passage can have a distant fingerprint, for example if one of its
words is repeated often.  So the index also holds each item's rarest runs, as
many as a similar passage can lack and one more: it has at least one of them.
What either way finds counts as a leak if the exact similarity confirms it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.binding import let

#: Words of 64 bits in the bitmap of word runs.  With more runs it lets more through to the join, which decides.
BITMAP_WORDS = 1 << 15


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits, without the empty pieces of :func:`split`."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")


def _run(words: Column, at: Column, shingle: int) -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in range(shingle)))


def _runs(words: Column, shingle: int) -> Column:
    """Hashes of all runs of ``shingle`` words; a shorter list is one run (a hash skips missing words)."""
    last = F.greatest(F.size(words) - shingle, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: _run(words, i, shingle))


def _bitmap(runs: DataFrame) -> Callable[[Column], Column]:
    """A test whether a hash may be among the ``run`` column; it never says no to one that is."""
    place = F.pmod(F.shiftright("run", 6), F.lit(BITMAP_WORDS)).cast("int")
    bit = lambda run: F.call_function("shiftleft", F.lit(1).cast("long"), run.bitwiseAND(F.lit(63)).cast("int"))
    words = [0] * BITMAP_WORDS
    for at, held in runs.groupBy(place.alias("at")).agg(F.bit_or(bit(F.col("run")))).collect():
        words[at] = held
    # The optimizer turns this into one constant array.
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")
    return lambda run: F.get(table, F.pmod(F.shiftright(run, 6), F.lit(BITMAP_WORDS)).cast("int")).bitwiseAND(bit(run)) != 0


def _fingerprint(words: Column) -> Column:
    """SimHash of single words: a bit is set if it is set in over half the words' hashes."""
    def add(hashes: Column, code: Column, bit: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.call_function("shiftright", h, bit).bitwiseAND(F.lit(1)) == 1))
        return code.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit))
                              .otherwise(F.lit(0).cast("long")))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda code, bit: add(hashes, code, bit)))


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists: shared over all entries, repeats counted."""
    def count(of: Column, x: Column) -> Column:
        return F.size(F.filter(of, lambda y: y == x))

    def shared(a: Column, b: Column) -> Column:
        return F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))

    return let(a, lambda a: let(b, lambda b: let(shared(a, b), lambda n: n / (F.size(a) + F.size(b) - n))))


def _least_shared(runs: Column, similarity: float) -> Column:
    """How many of its runs a list shares at least with any list of that similarity; the margin is for rounding."""
    return F.ceil(F.size(runs) * similarity - 1e-6).cast("int")


def _rarest_runs(known: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """``known`` with each item's ``runs`` and, in ``rare``, those of them of which every similar passage has one."""
    each = known.select("item_id", "item", F.explode(_runs(F.col("item"), shingle)).alias("run"))
    ranked = (each.join(each.groupBy("run").agg(F.count("*").alias("n")), "run").groupBy("item_id", "item")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("n", "run"))), lambda x: x["run"]).alias("runs")))
    return ranked.withColumn("rare", F.array_distinct(
        F.slice("runs", 1, F.size("runs") - _least_shared(F.col("runs"), similarity) + 1)))


def find_leaks(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8,
               radius: int = 7) -> DataFrame:
    """doc_id, item_id, similarity: each document and benchmark item that a passage of it repeats.

    A passage is a window of as many words as the item has, aligned by a shared run of ``shingle`` words; it repeats
    the item if their word runs have a weighted Jaccard similarity of at least ``similarity``.  Letter case and
    punctuation don't count.  An item of fewer than ``shingle`` words is repeated where all its words follow one another.
    Null texts, null ids and items without words match nothing; repeated rows give one result.  ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are not read.
    """
    known = items.select("item_id", _words("text").alias("item")).where(
        F.col("item_id").isNotNull() & (F.size("item") > 0)).distinct()
    runs = known.select(F.size("item").alias("length"), F.posexplode(_runs(F.col("item"), shingle)).alias("j", "run")).distinct()
    longest = runs.agg(F.max("length")).first()[0] or shingle
    sizes = [r[0] for r in runs.select(F.least("length", F.lit(shingle))).distinct().collect()]
    may_be_run = _bitmap(runs)

    def hits(words: Column) -> Column:
        def of_size(size: int) -> Column:
            def look(i: Column) -> Column:
                near = F.transform(F.sequence(i - longest, i + longest), lambda k: F.when(k >= 0, F.get(words, k)))
                return F.struct(i.alias("i"), _run(words, i, size).alias("run"), near.alias("near"))

            places = F.filter(F.sequence(F.lit(0), F.size(words) - size), lambda i: may_be_run(_run(words, i, size)))
            return F.when(F.size(words) >= size, F.transform(places, look)).otherwise(F.array())

        return F.flatten(F.array(*map(of_size, sizes or [shingle])))

    found = (docs.select("doc_id", F.explode_outer(let(_words("text"), hits)).alias("hit"))
             .where("doc_id is not null and hit is not null").select("doc_id", "hit.*"))

    # One window for each length and place; `near` starts `longest` words before the run.
    windows = (found.join(runs, "run").groupBy("doc_id", "length", (F.col("i") - F.col("j")).alias("start"))
               .agg(F.min(F.struct("j", "near")).alias("first"))
               .select("doc_id", "length", F.array_compact(F.slice("first.near", longest + 1 - F.col("first.j"), F.col("length")))
                       .alias("window")))
    width = 64 // (radius + 1)
    part = lambda code, k: F.call_function("shiftright", code, k * width).bitwiseAND(F.lit((1 << width) - 1))
    key = lambda block, value: F.struct(F.lit(block).alias("block"), value.alias("value"))
    # Blocks are numbered from 0; word runs have the number -1.
    keys = lambda code, runs: F.inline(F.concat(F.array(*(key(k, part(F.col(code), F.lit(k))) for k in range(radius + 1))),
                                                F.transform(runs, lambda run: key(-1, run))))
    index = (_rarest_runs(known, shingle, similarity)
             .select("item_id", "runs", "rare", F.size("item").alias("length"), _fingerprint(F.col("item")).alias("print")))
    looked_up = F.filter(F.array_distinct("held"), _bitmap(index.select(F.explode("rare").alias("run"))))
    differ = F.bit_count("differ")
    # A pair that agrees in several blocks or rare runs counts at the first of them.
    first_block = ~F.exists(F.sequence(F.lit(0), F.lit(radius)), lambda k: (k < F.col("block")) & (part(F.col("differ"), k) == 0))
    first_run = F.get(F.array_intersect("rare", "held"), F.lit(0)) == F.col("value")
    enough = F.size("held") - F.size(F.array_except("held", "runs")) >= _least_shared(F.col("held"), similarity)
    near = (windows.select("doc_id", "length", _fingerprint(F.col("window")).alias("code"), _runs(F.col("window"), shingle).alias("held"))
            .select("*", keys("code", looked_up)).join(index.select("*", keys("print", F.col("rare"))), ["length", "block", "value"])
            .withColumn("differ", F.col("code").bitwiseXOR(F.col("print")))
            .where(F.when(F.col("block") >= 0, (differ <= radius) & first_block).otherwise((differ > radius) & first_run & enough)))
    return (near.withColumn("similarity", _similarity(F.col("held"), F.col("runs")))
            .where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark item.

    Every row is judged by its own text, also where a doc_id is missing or repeated.
    """
    key = F.struct("doc_id", F.xxhash64("text"))
    found = find_leaks(docs.select(key.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(found, key == F.col("leak"), "left_anti")
