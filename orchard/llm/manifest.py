"""Merkle manifest of a table: one digest for the whole of it, and a proof for each row.

Every row is a leaf: the SHA-256 digest of its values. The leaves of a group (such as a language)
are put in order and folded, ``FANOUT`` neighbours at a time, until one digest is left; the groups'
digests are folded the same way into the root. Each fold is stored as a record from a digest to the
digests it was made of.

A proof lists what else went into each fold between a leaf and the root. It is found by walking down
the records from the root: the digits of a leaf's rank say which child to take, and the others are
noted. Leaves that lie together walk together, so a record is read once, however many leaves are
below it, and no digest is a hot key.

Rows may repeat: equal rows are leaves of their own, next to each other. A null value has a digest of
its own, a null group is a group, and a null key comes first. An empty table has no root and no rows.
Only the columns that are named are read, so others may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import fresh_path

FANOUT = 8
HASH_BITS = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Manifest:
    """``leaves``: ``tree, key, rank, n, digest, probe``. ``records``: by height above the leaves,
    ``digest, children``. ``roots``: ``tree, height, digest`` of each group."""

    leaves: DataFrame
    records: list[DataFrame]
    roots: DataFrame


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df``, written to the shared checkpoint folder once and read from there."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def joined_digest(parts: Column) -> Column:
    return F.sha2(F.concat_ws("", parts), HASH_BITS)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that none runs into the next."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), HASH_BITS)


def in_order(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``rank`` within its ``tree``, by ``key``, and the tree's number of leaves ``n``.

    The table is sorted in ranges, so a tree of any size is spread over many tasks; only the number of
    leaves that each task has of a tree is added up.
    """
    order = ["tree", "key", "digest"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    # The place of a row is the number of its task, shifted by 33 bits, plus its row number there.
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = F.expr("sum(rows) over (partition by tree order by part) - rows")
    offsets = parts.select("tree", "part", "first", before.alias("before"), F.expr("sum(rows) over (partition by tree)").alias("n"))
    return placed.join(offsets, ["tree", "part"]).withColumn("rank", F.expr("place - first + before")).drop("part", "place", "first", "before")


def fold(leaves: DataFrame) -> Manifest:
    """Fold the ordered leaves of each tree into one digest and store every fold."""
    leaves = stored(leaves, "leaves")
    nodes, records = leaves.select("tree", "rank", "n", "digest"), []
    roots = nodes.where("n = 1").select("tree", F.lit(0).alias("height"), "digest")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        run = nodes.where("n > 1").groupBy("tree", F.expr(f"rank div {FANOUT}").alias("rank"), F.expr(f"ceil(n / {FANOUT})").alias("n"))
        folded = run.agg(F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        nodes = stored(folded.withColumn("digest", joined_digest("children")), "folds")
        records.append(nodes.select("digest", "children"))
        roots = roots.union(nodes.where("n = 1").select("tree", F.lit(len(records)), "digest"))
        most = -(-most // FANOUT)
    return Manifest(leaves, records, roots)


def walk_down(manifest: Manifest, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Walk from the root of each tree to the leaves that are asked for.

    ``starts`` has ``tree, path``: what was noted above the tree's root, the topmost first.
    ``requests`` has ``tree, rank, request``. The result has ``request``, the tree's root ``top`` and
    the whole ``path``: for each fold, the digests to the left and to the right of the way taken.
    """
    begins = manifest.roots.join(starts, "tree").select("tree", "height", F.lit(0).cast("long").alias("rank"), F.col("digest").alias("top"), "digest", "path")
    digit, run = F.expr(f"cast(rank % {FANOUT} as int)").alias("digit"), F.expr(f"rank div {FANOUT}").alias("rank")
    # At each height, the children to visit below every node.
    turns = [requests.groupBy("tree", run).agg(F.collect_list(F.struct(digit, "request")).alias("turns"))]
    for _ in manifest.records[1:]:
        turns[-1] = stored(turns[-1], "turns")
        turns.append(turns[-1].groupBy("tree", run).agg(F.collect_list(F.struct(digit)).alias("turns")))
    at = None
    for height in range(len(manifest.records), 0, -1):
        here = begins.where(F.col("height") == height).drop("height")
        at = here if at is None else at.unionByName(here)
        record = manifest.records[height - 1].dropDuplicates(["digest"])  # equal rows can make equal folds
        seen = at.join(turns[height - 1], ["tree", "rank"]).join(record, "digest").withColumn("turn", F.explode("turns"))
        taken, last = F.col("turn.digit"), F.size("children")
        left, right = F.slice("children", F.lit(1), taken), F.slice("children", taken + 2, last)
        step = F.struct(F.concat_ws("", left).alias("left"), F.concat_ws("", right).alias("right"))
        at = seen.select(
            "tree", (F.col("rank") * FANOUT + taken).alias("rank"), "top", F.element_at("children", taken + 1).alias("digest"),
            F.concat("path", F.array(step)).alias("path"), *(["turn.request"] if height == 1 else []),
        )
    single = begins.where("height = 0").join(requests.drop("rank"), "tree").select("request", "top", "path")
    return single if at is None else at.select("request", "top", "path").unionByName(single)


def prove(leaves: DataFrame) -> DataFrame:
    """Fold ``leaves`` (``tree, key, digest, probe``) and check each ``probe`` against the root.

    One row per leaf: ``key``, ``leaf``, the digest of its tree (``subroot``) and of everything
    (``root``), ``proof`` (the other digests on its way, from the leaf up), ``folded_root`` (the root
    that ``probe`` gives in the leaf's place) and ``verified``, whether that is the root.
    """
    trees = fold(in_order(leaves))
    subroots = trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    whole = fold(in_order(subroots))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    top = whole.roots.select("tree", nothing.alias("path"))
    ways = walk_down(whole, top, whole.leaves.select("tree", "rank", F.col("key").alias("request")))
    starts = stored(ways.select(F.col("request").alias("tree"), "path"), "ways")
    requests = trees.leaves.select("tree", "rank", F.struct("key", "digest", "probe").alias("request"))
    root = whole.roots.select("digest").first()
    found = walk_down(trees, starts, requests).withColumn("root", F.lit(root and root["digest"]).cast("string"))
    up = F.reverse("path")
    folded = F.aggregate(up, F.col("request.probe"), lambda under, step: F.sha2(F.concat(step["left"], under, step["right"]), HASH_BITS))
    return found.select(
        "request.key", F.col("request.digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat_ws("", F.transform(up, lambda step: F.concat(step["left"], step["right"]))).alias("proof"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of the documents by language, with a proof for each of them.

    To show that changes are found, the texts of a third of the documents are checked in lower case.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")

    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    # The mark before a language keeps a null apart from every text and puts it first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    digests = docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf(F.col("text")).alias("digest"), F.when(changed, leaf(F.translate("text", UPPER, LOWER))).alias("other"))
    leaves = stored(digests.select("tree", "key", "digest", F.coalesce("other", "digest").alias("probe")), "digests")
    return prove(leaves).select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", HASH_BITS).alias("proof_sha256"), "folded_root", "verified")
