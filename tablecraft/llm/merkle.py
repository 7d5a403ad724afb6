"""A Merkle manifest of a dataset: one root digest, and for each record the proof that it belongs to it.

Every group of records is a tree whose nodes are the digests of RUN consecutive nodes below, and the
groups' roots, in order, are the leaves of one more tree. A digest is written as 64 hex digits, so a
level of a tree is one string: parents are digests of its fixed-width substrings, and the siblings of a
node are the substrings on both sides of it. Records are cut into blocks of BLOCK consecutive leaves that
hold whole subtrees, so a group of any size is spread over many tasks. The blocks' own roots are the
leaves of the next, much smaller tree, until one block is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.tables import stored

RUN = 3
#: Levels in a block, and the leaves below its root.
HEIGHT = 5
BLOCK = RUN**HEIGHT
HEX = 64


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts joined, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its text, or `-` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's root only for the record it was built from."""
    return F.aggregate(proof, leaf, lambda node, run: digest(run["left"], node, run["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf upwards, left to right."""
    return digest(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""))


def _placed(items: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Adds `_place`, the position of each row in its group from 0, and `_total`, the group's number of rows.

    Rows are sorted in slices. A group's share of each slice is counted, so one that fills many slices is
    never sorted or joined as a whole.
    """
    slices = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = stored(
        items.repartitionByRange(slices, F.col(group), *order)
        .sortWithinPartitions(F.col(group), *order)
        .withColumn("_share", F.struct(F.col(group).alias("group"), F.spark_partition_id().alias("slice")))
        .withColumn("_row", F.monotonically_increasing_id()),
        "ordered-leaves",
    )
    shares = sliced.groupBy("_share").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy("_share.group")
    earlier = whole.orderBy("_share.slice").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        "_share", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("_total")
    )
    return sliced.join(shares, "_share").withColumn("_place", F.col("_row") + F.col("_shift")).drop("_share", "_row", "_shift")


def _parents(level: Column) -> Column:
    """The level above: the digest of every RUN nodes of `level`, joined."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN * HEX))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(RUN * HEX)), 256)), "")


def _levels(leaves: Column, only: Column) -> Column:
    """All levels of a block, from its leaves to its root. The `only` block of a group ends at the first single node."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(HEIGHT)),
        F.array(leaves),
        lambda levels, _: F.when(only & (F.length(F.element_at(levels, -1)) == HEX), levels).otherwise(
            F.concat(levels, F.array(_parents(F.element_at(levels, -1))))
        ),
    )


def _siblings(levels: Column, place: Column) -> Column:
    """The siblings of leaf `place` of a block at every level below its root, as (left, right) substrings."""
    runs = []
    for height in range(HEIGHT):
        node = F.floor(place / RUN**height).cast("int")
        inside = node % RUN
        run = F.substring(F.get(levels, F.lit(height)), (node - inside) * HEX + 1, F.lit(RUN * HEX))
        runs.append(
            F.struct(F.substring(run, F.lit(1), inside * HEX).alias("left"), F.substring(run, (inside + 1) * HEX + 1, F.lit(RUN * HEX)).alias("right"))
        )
    return F.slice(F.array(*runs), F.lit(1), F.size(levels) - 1)


def _trees(items: DataFrame) -> DataFrame:
    """Builds the tree of each `_group` over its `_leaf` digests, which stand at `_place` 0 to `_total` - 1.

    Returns `_group`, `_item`, `_leaf`, `_proof` and the group's `_top`.
    """
    blocks = stored(
        items.groupBy("_group", F.floor(F.col("_place") / BLOCK).alias("_block"), "_total")
        .agg(F.array_sort(F.collect_list(F.struct("_place", "_leaf", "_item"))).alias("_leaves"))
        .withColumn("_levels", _levels(F.array_join("_leaves._leaf", ""), F.col("_total") <= BLOCK)),
        "blocks",
    )
    top = F.element_at("_levels", -1)
    if blocks.where(F.col("_total") > BLOCK).isEmpty():
        placed = blocks.withColumn("_above", F.array().cast("array<struct<left:string,right:string>>")).withColumn("_top", top)
    else:
        above = _trees(
            blocks.select(
                "_group", F.col("_block").alias("_place"), F.ceil(F.col("_total") / BLOCK).alias("_total"), top.alias("_leaf"),
                F.struct("_group", "_block").alias("_item"),
            )
        )
        placed = blocks.withColumn("_key", F.struct("_group", "_block")).join(
            above.select(F.col("_item").alias("_key"), F.col("_proof").alias("_above"), "_top"), "_key"
        )
    leaves = placed.select("_group", "_levels", "_above", "_top", F.explode("_leaves").alias("_at"))
    proof = F.concat(_siblings(F.col("_levels"), F.col("_at._place") % BLOCK), F.col("_above"))
    return leaves.select("_group", F.col("_at._item").alias("_item"), F.col("_at._leaf").alias("_leaf"), proof.alias("_proof"), "_top")


def build_manifest(records: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Adds `subroot`, `root` and `proof` to records that carry their digest in the column `leaf`.

    Within a `group`, leaves ascend by `key`, nulls first, and by their digest where keys repeat. Groups
    ascend by name in the order of its UTF-8 bytes, null first. `proof` lists the siblings of the record at
    each level, left and right of it, up to the root. Records should be narrow: all their columns travel
    with the leaves. An empty table gives an empty manifest.
    """
    items = records.select(F.struct(F.col(group).alias("name")).alias("_group"), F.col(leaf).alias("_leaf"), F.struct(*records.columns).alias("_item"))
    order = [F.col("_item")[key].asc_nulls_first(), F.col("_leaf")]
    trees = stored(_trees(_placed(stored(items, "leaves"), "_group", order)), "group-trees")
    roots = trees.groupBy("_group").agg(F.first("_top").alias("_leaf"))
    roots = roots.select(F.lit(0).alias("_all"), "_leaf", F.col("_group").alias("_item"))
    forest = _trees(_placed(stored(roots, "group-roots"), "_all", [F.col("_item")]).withColumnRenamed("_all", "_group"))
    joined = trees.join(forest.select(F.col("_item").alias("_group"), F.col("_proof").alias("_upper"), F.col("_top").alias("_root")), "_group")
    return joined.select(
        "_item.*", F.col("_top").alias("subroot"), F.col("_root").alias("root"), F.concat("_proof", "_upper").alias("proof")
    )
