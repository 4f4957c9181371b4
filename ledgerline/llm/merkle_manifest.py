"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves of one tree for each group (a language, say), in the order of their ids. Every
eight neighbours are hashed into their parent until one digest is left, and the groups' digests
are hashed in the same way into the root. A row's proof holds the digests beside its path, so
anyone with the root can check a single row without reading the others.

Proofs are found by pointer jumping. Every node first holds the digests beside it (its *segment*)
and points at its parent. A self-join then appends to each segment that of the node pointed at,
and takes over its pointer, which doubles the distance covered; after a few joins every pointer
has reached the root. The leaves under one parent travel as one row, since their way up is the
same from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import ascii_lower
from ledgerline.llm.tables import small_side
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table, require_columns

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Segments of up to this many bytes in all are broadcast to the nodes that append them.
BROADCAST_BYTES = 32 << 20
#: The tree over the groups' digests; those of the groups are numbered from 0.
TOP = -1
_STEP = "array<struct<left: string, right: string>>"


def row_digest(columns: list[Column]) -> Column:
    """sha256 (lowercase hex) of the fields, each ``-`` if null, else byte count, ``:``, value."""
    values = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to, given the digests beside its path (``steps``)."""
    return F.aggregate(steps, leaf, lambda at, s: F.sha2(F.concat(s["left"], at, s["right"]), 256))


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order`` within ``group``) and ``size``, the group's rows.

    Rows are sorted across tasks by ranges, so a large group is never held by one task.
    """
    rows = staged(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_at", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_part", F.shiftright("_at", 33))
    parts = rows.groupBy(*group, "_part").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy(*group or [F.lit(0)])
    before = own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *[F.col(c).alias(f"_{c}") for c in group],
        F.col("_part").alias("_of"),
        (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("_shift"),
        F.sum("n").over(own).alias("size"),
    )
    same = F.col("_part") == F.col("_of")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(small_side(parts), same).select(
        *[c for c in rows.columns if c not in ("_at", "_part")],
        (F.col("_at") - F.col("_shift")).alias("place"), "size",
    )


def _beside(members: Column, at: Column) -> Column:
    """The digests left and right of member ``at`` (from 0) in a run of structs."""
    digests = F.transform(members, lambda m: m["digest"])
    return F.struct(
        F.array_join(F.slice(digests, 1, at), "").alias("left"),
        F.array_join(F.slice(digests, at + 2, FANOUT), "").alias("right"),
    )


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """The parents of ``nodes`` (``tree, level, place, size, digest``) with their ``members``."""
    member = F.struct("place", "digest", *carried)
    return (
        nodes.withColumn("place_above", F.expr(f"place div {FANOUT}"))
        .groupBy("tree", "level", "size", "place_above")
        .agg(F.array_sort(F.collect_list(member)).alias("members"))
        .select(
            "tree", (F.col("level") + 1).alias("level"), F.col("place_above").alias("place"),
            F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"), "members",
            F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
        )
    )


def _climb(nodes: DataFrame, links: list[DataFrame]) -> DataFrame:
    """Hash ``nodes`` up to the last one of each tree, which is returned. Each other node is added
    to ``links`` with its parent and its segment."""
    tops = []
    while True:
        tops.append(nodes.where("size = 1"))
        open_ = nodes.where("size > 1")
        if open_.isEmpty():
            break
        runs = staged(_runs(open_), "merkle_level")
        links.append(
            runs.select("tree", "level", "place", "members", F.posexplode("members").alias("at", "m"))
            .select(
                F.struct("tree", (F.col("level") - 1).alias("level"), "m.place").alias("node"),
                F.struct("tree", "level", "place").alias("above"),
                F.array(_beside(F.col("members"), F.col("at"))).alias("steps"),
            )
        )
        nodes = runs.drop("members")
    last = tops[0]
    for top in tops[1:]:
        last = last.unionByName(top)
    return last


def _jumped(links: DataFrame, height: int) -> DataFrame:
    """Pointer jumping over ``node, above, steps``: the way of every node up to the root.

    ``height`` is the length of the longest way. After each join a node's pointer reaches twice as
    far; nodes that only lower ones point at are far fewer each time, and broadcast once small.
    """
    distance = 1
    while distance < height:
        links = staged(links, "merkle_links")
        further = links.where(f"node.tree = {TOP} OR node.level > {distance}").select(
            F.col("node").alias("middle"), F.col("above").alias("beyond"),
            F.col("steps").alias("more"),
        )
        held = further.agg(F.sum(F.size("more"))).first()[0] or 0
        if held * 64 * FANOUT <= BROADCAST_BYTES:
            further = F.broadcast(further)
        links = links.join(further, F.col("above") == F.col("middle"), "left").select(
            "node", F.coalesce("beyond", "above").alias("above"),
            F.concat("steps", F.coalesce("more", F.lit([]).cast(_STEP))).alias("steps"),
        )
        distance *= 2
    return links


def merkle_proofs(leaves: DataFrame, group: str = "lang") -> DataFrame:
    """``leaves`` (``doc_id``, ``leaf``, the ``group`` column and any others) with ``subroot``,
    ``root`` and ``steps``, the digests left and right of each leaf's path, lowest first.

    Leaves ascend by ``doc_id`` within a group, null ids first; rows that share an id follow their
    digests, and repeated rows are leaves of their own. Groups are ordered by code point with
    null first. Columns of ``leaves`` named like a new one are replaced. An empty table gives no
    rows.
    """
    require_columns(leaves, ["doc_id", "leaf", group], "leaves")
    names = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    rows = leaves.select(
        F.col(group).alias("group"), F.col("doc_id").alias("id"), F.col("leaf").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
    )
    rows = _numbered(rows, ["group"], ["id", "digest"])
    groups = _numbered(rows.where("place = 0").select("group"), [], ["group"])
    trees = groups.select(F.col("group").alias("_group"), F.col("place").alias("tree"))
    rows = rows.join(small_side(trees), F.col("group").eqNullSafe(F.col("_group")))
    # The lowest runs keep their leaves; a leaf without neighbours in its group stays as it is.
    runs = _runs(rows.withColumn("level", F.lit(0)).withColumn("alone", F.col("size") == 1),
                 "row", "alone")
    alone = F.col("members")[0]["alone"]
    runs = staged(
        runs.withColumn("digest", F.when(alone, F.col("members")[0]["digest"]).otherwise(F.col("digest"))),
        "merkle_runs",
    )
    links: list[DataFrame] = []
    subroots = staged(_climb(runs.drop("members"), links), "subroots")
    count = subroots.count()
    tops = subroots.select(
        F.lit(TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"),
        F.col("tree").alias("place"), F.lit(count).cast("bigint").alias("size"), "digest",
    )
    upper: list[DataFrame] = []
    top = _climb(tops, upper).first()  # one row, or none for an empty table
    height = len(links) + len(upper)
    # A group's last digest is the same node as its leaf in the top tree.
    own = subroots.select(F.struct("tree", "level", "place").alias("last"), F.col("tree").alias("t"))
    leaf_place = F.struct(F.lit(TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"),
                          F.col("t").alias("place"))
    if upper:
        first = upper[0].join(own, F.col("node") == leaf_place).select(
            F.col("last").alias("node"), "above", "steps"
        )
        links += [first, *upper[1:]]
    way = F.lit([]).cast(_STEP)
    paths = runs.select("tree", "level", "place", "members")
    if links:
        all_links = links[0]
        for more in links[1:]:
            all_links = all_links.unionByName(more)
        ways = _jumped(all_links, height).select(
            F.col("node.tree").alias("_tree"), F.col("node.place").alias("_place"), "steps"
        ).where("node.level = 1")
        paths = paths.join(
            ways, (F.col("tree") == F.col("_tree")) & (F.col("place") == F.col("_place")), "left"
        )
        way = F.coalesce("steps", way)
    else:
        paths = paths.withColumn("steps", way)
    own_step = F.when(F.col("m.alone"), F.lit([]).cast(_STEP)).otherwise(
        F.array(_beside(F.col("members"), F.col("at")))
    )
    ends = subroots.select(
        "tree", F.col("digest").alias("subroot"), F.lit(top and top["digest"]).alias("root")
    )
    return (
        paths.join(small_side(ends), "tree")
        .select("subroot", "root", "members", way.alias("way"), F.posexplode("members").alias("at", "m"))
        .select("m.row.*", "subroot", "root", F.concat(own_step, "way").alias("steps"))
    )


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of ``documents`` by language, and a drill that checks it.

    For a third of the documents (by a checksum of their id) the drill lower-cases A-Z in the text,
    then every document is checked against the root with its proof. Returns ``doc_id, leaf,
    subroot, root, proof_sha256`` of the untouched documents, ``folded_root`` as found in the
    drill, and whether it is the root (``verified``). Only documents that the drill changed fail.
    """
    docs = require_columns(read_table(spark, root, "documents"), FIELDS, "documents")
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = row_digest([*map(F.col, FIELDS[:-1]), ascii_lower(F.col("text"))])
    leaf = row_digest([*map(F.col, FIELDS)])
    leaves = staged(
        docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(touched, changed).alias("seen")),
        "leaves",
    )
    beside = F.transform("steps", lambda s: F.concat(s["left"], s["right"]))
    return (
        merkle_proofs(leaves)
        .withColumn("folded_root", folded(F.coalesce("seen", "leaf"), F.col("steps")))
        .select(
            "doc_id", "leaf", "subroot", "root",
            F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
            "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
