"""A hash tree over a corpus: one digest proves a dataset, a short path proves a document.

Documents of a group (a source) are leaves in order of their id.  Three
consecutive nodes at a time are hashed into their parent until one is left, the
group's root; the roots of all groups make the dataset's root in the same way.

Blocks of 3 ** 5 leaves are aligned with the tree, so each is hashed in a row of its
own: a level of the block is one string of 64-character digests, the digests of
the next level are those of its substrings of three, and the siblings of a node are
the substrings beside it.  The blocks' roots are the leaves of a tree 243
times smaller, which is built likewise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.llm.ranks import sorted_places
from riskstream.session import materialize

CHILDREN = 3
BLOCK_LEVELS = 5
BLOCK = CHILDREN ** BLOCK_LEVELS
DIGEST = 64

STEPS = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: of each value its number of bytes and its text, so that no two rows are spelled alike."""
    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(F.concat(*map(spelled, values)))


def _parents(level: Column) -> Column:
    width = CHILDREN * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: digest(F.substring(level, i * width + 1, F.lit(width)))), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block with its ``members``, its levels and its ``top``; ``places`` counts the group's nodes.

    ``nodes`` has ``group, place, places, node`` and what goes with a node, ``own``.
    """
    rows = (nodes.groupBy("group", "places", F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "node", "own"))).alias("members"))
            .withColumn("level0", F.array_join("members.node", "")))
    for level in range(BLOCK_LEVELS):
        # A group's tree ends at the level where one node is left.
        rows = rows.withColumn(f"level{level + 1}", F.when(F.col("places") > CHILDREN ** level, _parents(F.col(f"level{level}")))
                               .otherwise(F.col(f"level{level}")))
    return materialize(rows.withColumnRenamed(f"level{BLOCK_LEVELS}", "top"), "manifest")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of the nodes, the blocks of their roots, and so on until each group has one block."""
    found = [_blocks(nodes)]
    while (found[-1].agg(F.max("places")).first()[0] or 0) > BLOCK:
        found.append(_blocks(found[-1].select(
            "group", F.col("block").alias("place"), F.ceil(F.col("places") / BLOCK).alias("places"),
            F.col("top").alias("node"), F.lit(None).cast("string").alias("own"))))
    return found


def _descend(stages: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``group, node, own`` of the lowest stage with the columns of ``roots`` and the ``path`` up from each node.

    ``roots`` has a row per group: ``group``, what is known of it, and the ``path`` from its root upwards.
    """
    known = [x for x in roots.columns if x not in ("group", "path")]
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for stage in reversed(stages):
        nodes = stage.join(above, ["group", "block"]).select("*", F.explode("members").alias("member"))
        at = F.col("member.place") % BLOCK
        steps = []
        for level in range(BLOCK_LEVELS):
            place = F.floor(at / CHILDREN ** level)
            child = place % CHILDREN
            first = ((place - child) * DIGEST + 1).cast("int")
            text = F.col(f"level{level}")
            steps.append(F.when(F.col("places") > CHILDREN ** level, F.struct(
                F.substring(text, first, (child * DIGEST).cast("int")).alias("before"),
                F.substring(text, (first + (child + 1) * DIGEST).cast("int"), ((CHILDREN - 1 - child) * DIGEST).cast("int")).alias("after"))))
        path = F.concat(F.array_compact(F.array(*steps)).cast(STEPS), "path")
        above = nodes.select("group", F.col("member.place").alias("block"), "member.node", "member.own", *known, path.alias("path")) \
            .select("group", "block", *(["node", "own"] if stage is stages[0] else []), *known, "path")
    return above.drop("block")


def path_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def path_digest(path: Column) -> Column:
    """The digest of all siblings of a path, from the leaf upwards and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def build_manifest(documents: DataFrame, columns: list[str], presented: Column | None = None,
                   id_column: str = "doc_id", group_column: str = "source") -> DataFrame:
    """Returns ``id, group, leaf, presented, subroot, root, path``, one row per document.

    A leaf is the digest of the row's ``columns``; ``subroot`` is the root of its group
    and ``root`` that of the dataset.  ``path`` holds the siblings from the leaf to the
    root.  ``presented`` is a digest to be verified later, by default the leaf: a row is
    what the manifest says when ``path_root`` leads from it to the root.

    Groups are ordered by the bytes of their names, a null group first.  Null ids
    come first in their group; rows with one id are ordered by their leaves.  An
    empty table has no rows and no root.  The texts are read once; only digests move.
    """
    leaf = row_digest(*(F.col(f"`{x}`") for x in columns))
    group = F.when(F.col(group_column).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group_column).cast("string")))
    leaves = materialize(documents.select(F.col(id_column).alias("id"), group.alias("group"), leaf.alias("node"),
                                          (leaf if presented is None else presented).alias("presented")), "manifest")
    nodes = sorted_places(leaves, "group", [F.col("id"), F.col("node")], "manifest")
    stages = _climb(nodes.select("group", "place", "places", "node", F.struct("id", "presented").alias("own")))
    subroots = stages[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("top").alias("node"))
    upper = _climb(sorted_places(subroots, "group", [F.col("name")], "manifest")
                   .select("group", "place", "places", "node", F.col("name").alias("own")))
    root = upper[-1].select("group", F.col("top").alias("root"), F.array().cast(STEPS).alias("path"))
    roots = _descend(upper, root).select(F.col("own").alias("group"), F.col("node").alias("subroot"), "root", "path")
    return _descend(stages, roots).select(
        "own.id", F.when(F.col("group") != "", F.substring("group", 2, 2 ** 31 - 1)).alias("group"), F.col("node").alias("leaf"),
        "own.presented", "subroot", "root", "path")
