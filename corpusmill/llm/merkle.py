"""A Merkle tree over a document collection, with a proof for every document.

Every group of documents, such as a source, has a tree of its own whose leaves
are the documents' digests in order; the groups' roots are the leaves of a last
tree, whose root stands for the whole collection.  A parent is the digest of up
to ``fanout`` neighbours.

A group's leaves are cut into aligned blocks, and one task builds the small tree
of a block.  The blocks then find the rest of the tree by a butterfly exchange:
in every round the blocks of ``fanout`` neighbouring subtrees swap these
subtrees' roots, one block of each asking one block of each other.  All of them
compute the parent, so after the last round each block has the root and its own
proof, and nothing has to travel down again.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.workspace import Workspace

#: Levels of the tree that one task builds; a block has fanout ** LEVELS leaves.
LEVELS = 7
#: Leaves that one task gets, of many blocks.
TASK_ROWS = 100_000
#: Successive leaves that get the facts of their group under one key, so that a group of any size is spread.
STRETCH = 1_000_000


def record_digest(*columns: str) -> Column:
    """SHA-256 of a record, in hex: of each value its length in bytes, ``:`` and the value, or ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof; another root than the tree's means that the record was changed."""
    levels = F.filter(F.split(proof, ","), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.replace(level, F.lit("*"), node).cast("binary"), 256))


def siblings(proof: Column) -> Column:
    """The digests in a proof, joined from the leaf's level up and from left to right."""
    return F.translate(proof, "*,", "")


def _small_tree(leaves: list[str], fanout: int, levels: int | None) -> tuple[str, list[str]]:
    """Root and proofs of a tree of so many levels, or of as many as lead to a single node."""
    nodes, proofs, width = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1 if levels is None else width < fanout**levels:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at: at + fanout]
            above.append(hashlib.sha256("".join(run).encode()).hexdigest())
            for k in range(len(run)):
                level = "".join([*run[:k], "*", *run[k + 1:]])
                for proof in proofs[(at + k) * width: (at + k + 1) * width]:
                    proof.append(level)
        nodes, width = above, width * fanout
    return nodes[0], [",".join(p) for p in proofs]


def _numbered(work: Workspace, rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, their number from 0 in the order of the columns ``by``; the driver gets one count a partition."""
    place = work.save(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id()), name)
    place = place.withColumn("_part", F.shiftright("_id", 33))
    counts = place.groupBy("_part").count().toPandas().sort_values("_part")
    starts = pd.DataFrame({"_part": counts["_part"].astype("int64"), "_start": (counts["count"].cumsum() - counts["count"]).astype("int64")})
    return (place.join(rows.sparkSession.createDataFrame(starts, "_part long, _start long"), "_part")
            .withColumn(name, F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_part", "_start", "_id"))


def exchange(work: Workspace, blocks: DataFrame, fanout: int) -> DataFrame:
    """tree, block, root and proof for ``blocks`` (tree, block, blocks, node): one row a block of a tree, ``blocks`` being their number."""
    state = blocks.select("tree", "block", "blocks", "node", F.lit("").alias("proof"))
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        start = F.expr(f"block div {width * fanout} * {width * fanout}") + F.col("k") * width
        # A subtree at the end may have fewer blocks than ask it, so its blocks answer several.
        asked = start + F.col("block") % width % F.least(F.lit(width), F.col("blocks") - start)
        asks = (state.select("tree", "block", "blocks", F.explode(F.array(*map(F.lit, range(fanout)))).alias("k"))
                .where(start < F.col("blocks")).select("tree", F.col("block").alias("asker"), "k", asked.alias("block")))
        heard = (asks.join(state.select("tree", "block", "node"), ["tree", "block"]).groupBy("tree", F.col("asker").alias("block"))
                 .agg(F.sort_array(F.collect_list(F.struct("k", "node"))).alias("heard")))
        own = F.expr(f"block div {width} % {fanout}")
        level = F.array_join(F.transform("heard", lambda x: F.when(x["k"] == own, "*").otherwise(x["node"])), "")
        parent = F.sha2(F.array_join(F.col("heard.node"), "").cast("binary"), 256)
        grows = F.col("blocks") > width
        state = work.save(state.join(heard, ["tree", "block"]).select(
            "tree", "block", "blocks", F.when(grows, parent).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.concat_ws(",", F.nullif("proof", F.lit("")), level)).otherwise(F.col("proof")).alias("proof")), f"round-{width}")
        width *= fanout
    return state.select("tree", "block", F.col("node").alias("root"), "proof")


def _grow(work: Workspace, leaves: DataFrame, fanout: int) -> DataFrame:
    """tree, at, root and proof for ``leaves`` (tree, at, n, leaf): n leaves a tree, ``at`` being their places from 0."""
    size = fanout**LEVELS
    tasks = leaves.count() // TASK_ROWS + 1
    cut = leaves.select("tree", "at", "leaf", F.expr(f"at div {size}").alias("block"), F.expr(f"(n + {size - 1}) div {size}").alias("blocks"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        done = []
        for _, block in part.sort_values(["tree", "at"]).groupby(["tree", "block"]):
            node, proofs = _small_tree(block["leaf"].tolist(), fanout, LEVELS if block["blocks"].iloc[0] > 1 else None)
            done.append(block[["tree", "block", "blocks", "at"]].assign(node=node, proof=proofs))
        return pd.concat(done)

    built = work.save(cut.groupBy(F.pmod(F.xxhash64("tree", "block"), F.lit(tasks)).alias("task")).applyInPandas(
        build, "tree long, block long, blocks long, at long, node string, proof string"), "small-trees")
    blocks = exchange(work, built.where(F.col("at") % size == 0).select("tree", "block", "blocks", "node"), fanout)
    return built.select("tree", "block", "at", F.col("proof").alias("lower")).join(blocks, ["tree", "block"]).select(
        "tree", "at", "root", _joined("lower", "proof").alias("proof"))


def _joined(lower: str, upper: str) -> Column:
    return F.array_join(F.filter(F.array(lower, upper), lambda p: p != ""), ",")


def prove(leaves: DataFrame, key: str = "doc_id", group: str = "source", fanout: int = 3) -> DataFrame:
    """The rows of ``leaves`` with subroot, root and proof.

    ``leaves`` has ``key``, ``group`` and ``leaf``, the digest of a record such as :func:`record_digest` makes; other
    columns stay as they are, unless they have the names of the new ones.  A group's leaves ascend by ``key`` and then
    by digest, nulls first; the groups ascend, null being one of them and the first.  ``subroot`` is the root of the
    group's tree.  ``proof`` has a part for each level, parted by commas: the neighbours' digests with ``*`` in the
    place of the record's own.  It is empty for the only record of a collection.  Repeated rows are leaves of their own.
    """
    work, above = (Workspace(leaves.sparkSession, "merkle") for _ in range(2))
    names = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = work.save(leaves.select(F.struct(*names).alias("row"), F.struct(group).alias("group"), F.col(key).alias("key"), "leaf"), "leaves")
    rows = _numbered(work, rows, ["group", "key", "leaf"], "number").withColumn("stretch", F.expr(f"number div {STRETCH}"))

    groups = rows.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    groups = _numbered(work, groups, ["group"], "tree")
    facts = rows.select("group", "stretch").distinct().join(groups, "group")
    placed = work.save(rows.join(facts, ["group", "stretch"]).select(
        "tree", (F.col("number") - F.col("first")).alias("at"), "n", "leaf", "row"), "placed")

    lower = _grow(work, placed.select("tree", "at", "n", "leaf"), fanout)
    tops = above.save(lower.where("at = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.col("root").alias("leaf")), "subroots")
    upper = _grow(above, tops.withColumn("n", F.lit(tops.count())), fanout).select(F.col("at").alias("tree"), "root", F.col("proof").alias("upper"))
    return (placed.select("tree", "at", "row").join(lower.withColumnRenamed("root", "subroot"), ["tree", "at"]).join(upper, "tree")
            .select("row.*", "subroot", "root", _joined("proof", "upper").alias("proof")))
