"""A Merkle manifest of a table: a digest per row, per group and of everything, with a proof for every row.

The rows of a group stand in order. Every eight neighbouring digests are hashed
together, again and again, until one is left; the groups' digests are then
joined to one root in the same way. Whoever knows the root can tell from a row
and its proof, the digests beside its way up, whether the row is unchanged.

Aligned blocks of 512 rows each rise three levels at once. A block keeps every
level as one string of hex digests, so parents are hashes of fixed-width pieces
of it and a proof is what stands beside a piece. The digests of the blocks are
the rows of the next round, so a table of any size takes a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import ordered_position
from tessera.session import pinned

#: Neighbours hashed together, levels that a block rises at once, and characters of a digest.
FAN_OUT, LEVELS, WIDTH = 8, 3, 64
BLOCK = FAN_OUT**LEVELS


def row_digest(*fields: Column) -> Column:
    """The hex SHA-256 of the fields in a form in which no two rows look alike: ``bytes:value``, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _whole_div(column: Column, by: int) -> Column:
    return F.call_function("div", column, F.lit(by))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes (tree, size, position, digest, carried), with all levels that each rises.

    The members of a block are at most 512, however large the tree.
    """
    members = F.array_sort(F.collect_list(F.struct("position", "digest", "carried")))
    # One key of all three: grouped by columns, a tree that was gathered in one task by a join would stay there.
    key = F.struct("tree", "size", _whole_div(F.col("position"), BLOCK).alias("block"))
    blocks = nodes.groupBy(key.alias("key")).agg(members.alias("members")).select("key.*", "members")
    blocks = blocks.withColumn("level_0", F.array_join("members.digest", "").cast("binary"))
    for level in range(LEVELS):
        below, run = F.col(f"level_{level}"), FAN_OUT * WIDTH
        runs = F.sequence(F.lit(0), _whole_div(F.length(below) - 1, run).cast("int"))
        parents = F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(below, i * run + 1, F.lit(run)), 256)), "")
        blocks = blocks.withColumn(f"level_{level + 1}", F.when(_rises(level), parents.cast("binary")).otherwise(below))
    return blocks


def _rises(level: int) -> Column:
    """Whether more than one node of the tree is left at this level."""
    return F.col("size") > FAN_OUT**level


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The blocks of every round, from the rows up to one block per tree."""
    rounds = [pinned(_blocks(nodes))]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        size = _whole_div(F.col("size") + BLOCK - 1, BLOCK)
        above = rounds[-1].select(
            "tree", size.alias("size"), F.col("block").alias("position"), F.col(f"level_{LEVELS}").cast("string").alias("digest"),
            F.lit(None).alias("carried"),
        )
        rounds.append(pinned(_blocks(above)))
    return rounds


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every row with its way up: for each level the digests left and right of it. ``tops`` has the way from each tree's digest on."""
    ways = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        own = []
        for level in range(LEVELS):
            at, text = _whole_div(F.col("place"), FAN_OUT**level), F.col(f"level_{level}")
            first = at - at % FAN_OUT
            left = F.substring(text, (first * WIDTH + 1).cast("int"), ((at - first) * WIDTH).cast("int"))
            right = F.substring(text, ((at + 1) * WIDTH + 1).cast("int"), ((first + FAN_OUT - 1 - at) * WIDTH).cast("int"))
            step = F.array(F.struct(left.alias("left"), right.alias("right")))
            own.append(F.when(_rises(level), step).otherwise(F.slice(step, 1, 0)))
        members = blocks.join(ways, ["tree", "block"]).select("*", F.posexplode("members").alias("place", "member"))
        ways = members.select(
            "tree", F.col("member.position").alias("block"), F.concat(*own, "way").alias("way"),
            *[c for c in tops.columns if c not in ("tree", "way")], "member.digest", "member.carried",
        ).drop(*(() if blocks is rounds[0] else ("digest", "carried")))
    return ways


def manifest(rows: DataFrame, group: str, order: str, digest: Column, **carried: Column) -> DataFrame:
    """One row per input row: group, order, leaf (its digest), subroot (its group's), root, way (its proof) and what is carried.

    Within a group rows go by ``order``, a null first, then by digest; a null
    group comes before all others. Repeated rows are leaves of their own. An
    empty table gives an empty manifest. Other columns of ``rows`` are not read.
    """
    # A tree's name sorts like its group, with a null before the empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keep = F.struct(F.col(group).alias("group"), F.col(order).alias("order"), *[c.alias(f"with_{name}") for name, c in carried.items()])
    leaves = pinned(rows.select(tree.alias("tree"), F.col(order).alias("order"), digest.alias("digest"), keep.alias("carried")))
    placed = ordered_position(leaves, ["tree", "order", "digest"])
    sizes = pinned(placed.groupBy("tree").agg(F.count("*").alias("size"), F.min("position").alias("first")))
    largest, trees = sizes.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    nodes = placed.join(sizes, "tree").withColumn("position", F.col("position") - F.col("first"))
    rounds = _climb(nodes, largest)

    subroots = rounds[-1].select("tree", F.col(f"level_{LEVELS}").cast("string").alias("digest"))
    groups = ordered_position(subroots, ["tree"]).select(
        F.lit("").alias("tree"), F.lit(trees).cast("long").alias("size"), (F.col("position") - 1).alias("position"), "digest",
        F.col("tree").alias("carried"),
    )
    top = _climb(groups, trees)
    whole = top[-1].select(
        "tree", F.col(f"level_{LEVELS}").cast("string").alias("root"),
        F.array().cast("array<struct<left: binary, right: binary>>").alias("way"),
    )
    tops = _descend(top, whole).select(F.col("carried").alias("tree"), "way", "root", F.col("digest").alias("subroot"))
    return _descend(rounds, tops).select(
        F.col("carried.group").alias(group), F.col("carried.order").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "way",
        *[F.col(f"carried.with_{name}").alias(name) for name in carried],
    )


def folded_root(leaf: Column, way: Column) -> Column:
    """The root that a row's digest leads to by its proof; the manifest's root if the row is unchanged."""
    return F.aggregate(
        way, leaf.cast("binary"), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256).cast("binary")
    ).cast("string")


def way_digest(way: Column) -> Column:
    """One digest for a whole proof: of all digests beside the way up, level by level, left to right."""
    return F.sha2(F.aggregate(way, F.lit("").cast("binary"), lambda so_far, beside: F.concat(so_far, beside["left"], beside["right"])), 256)
