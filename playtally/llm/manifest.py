"""Build a Merkle tree over a dataset, with one root hash and an inclusion proof for each row.

Each group of rows has its own subtree, and the subtree roots are the leaves of a top-level tree. A
leaf's position is the rank of its id in the group's bitmap, which avoids sorting the rows. Dividing
the position by the arity gives the parent position (``run``) and, as the remainder, the child slot.
Each level is therefore built by one aggregation into slot arrays, regardless of group size.

Texts are hashed before any shuffle, so only their 32-byte digests are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.conditions import holds, coalesce_zero
from playtally.llm.bitmaps import build_bitmaps, with_ranks
from playtally.llm.columns import replicate_rows
from playtally.llm.tasks import broadcast_if_small
from playtally.operators.joins import join_null_safe, union_by_name
from playtally.operators.ordered import before, with_window_measures
from playtally.sources.files import join_path
from playtally.sources.workspace import materialize

_PROOF_SCHEMA = "array<struct<left:array<binary>,right:array<binary>>>"
_COPIES_PER_BLOCK = 100_000
# Each group row contains the group name and its proof, which takes a few hundred bytes per level.
_MAX_BROADCAST_GROUPS = 10_000


@dataclass(frozen=True)
class ManifestLayout:
    """Tree configuration: hashed ``fields``, integer ``key`` column, ``group`` column and arity.

    A leaf is the SHA-256 of its concatenated fields, each encoded as ``-`` if null and otherwise as
    ``<UTF-8 byte length>:<value as string>``. An internal node is the SHA-256 of its children's
    concatenated lowercase hex digests.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    arity: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or not self.fields:
            raise ValueError(
                "a node needs room for two children, and a leaf at least one field"
            )

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return the ``id``, UTF-8 encoded ``group`` and leaf ``digest`` of each row."""
        parts = []
        for value in (F.col(name).cast("string") for name in self.fields):
            parts += [
                F.coalesce(F.concat(F.octet_length(value), F.lit(":")), F.lit("-")),
                value,
            ]
        return df.select(
            F.col(self.key).cast("long").alias("id"),
            F.col(self.group).cast("string").cast("binary").alias("group"),
            F.unhex(F.sha2(F.concat_ws("", *parts), 256)).alias("digest"),
        )


@dataclass(frozen=True)
class Manifest:
    """A materialized Merkle tree. ``root`` is a hex digest, or ``None`` for an empty dataset.

    ``leaves`` contains each row's ``id``, ``digest``, ``tree`` and ``position``. ``levels`` is
    ordered bottom-up and contains the sibling digests (``slots``) per ``tree`` and ``run``.
    ``groups`` contains each ``group`` with its ``tree`` index, its ``subroot`` and the subroot's
    inclusion ``proof``.
    """

    layout: ManifestLayout
    leaves: DataFrame
    levels: Sequence[DataFrame]
    groups: DataFrame
    root: str | None


def _to_hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _concat_hex_digests(digests: Column) -> Column:
    return F.array_join(F.transform(digests, _to_hex), "")


def _index_groups(leaves: DataFrame) -> DataFrame:
    """Return each ``group`` with its ``n_leaves`` and its zero-based sort index, ``tree``."""
    group_sizes = leaves.groupBy("group").agg(F.count("*").alias("n_leaves"))
    partition_cols = {"whole": F.lit(0), "range": F.spark_partition_id()}
    partitioned = materialize(
        group_sizes.repartitionByRange("group").withColumns(partition_cols)
    )
    indexed = with_window_measures(
        partitioned,
        ["whole"],
        ["group"],
        [F.col("range")],
        earlier=before(F.sum, F.lit(1)),
    )
    return materialize(
        indexed.select("group", "n_leaves", coalesce_zero("earlier").alias("tree"))
    )


def _break_rank_ties(tied: DataFrame) -> DataFrame:
    """Assign unique ranks to rows that share a bitmap rank, ordered by id and then digest."""
    counts = tied.groupBy("tree", "rank", "id", "digest").count()
    slice_cols = [F.col("id"), F.substring("digest", 1, 2)]
    preceding_count = before(F.sum, F.col("count"))
    with_offsets = with_window_measures(
        counts, ["tree", "rank"], ["id", "digest"], slice_cols, earlier=preceding_count
    )
    replicated = replicate_rows(with_offsets, "count", "copy", _COPIES_PER_BLOCK)
    return replicated.withColumn(
        "rank", F.col("rank") + coalesce_zero("earlier") + F.col("copy")
    )


def _assign_leaf_positions(leaves: DataFrame, groups: DataFrame) -> DataFrame:
    tree_lookup = broadcast_if_small(
        groups.select("group", "tree"), _MAX_BROADCAST_GROUPS
    )
    members = join_null_safe(leaves, tree_lookup, ["group"]).withColumn(
        "bitmap", F.col("tree")
    )
    columns = "id", "digest", "tree", F.col("rank").alias("position")
    ranked = materialize(
        with_ranks(members, build_bitmaps(members)).drop("group", "bitmap")
    )
    exact = ranked.filter("is_exact").select(*columns)
    tied = ranked.filter("NOT is_exact")
    return (
        exact
        if tied.isEmpty()
        else exact.union(materialize(_break_rank_ties(tied).select(*columns)))
    )


def _parent_position_and_slot(arity: int) -> tuple[Column, Column]:
    return F.expr(f"position DIV {arity}"), (F.col("position") % arity).cast("int")


def _build_merkle_levels(
    nodes: DataFrame, max_width: int, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the materialized levels above ``nodes`` and the root ``digest`` of each ``tree``.

    Run 0 has a single slot only when the tree has been reduced to its root.
    """
    parent_position, slot = _parent_position_and_slot(arity)
    digest_by_slot = F.map_from_entries(F.collect_list(F.struct(slot, "digest"))).alias(
        "by_slot"
    )
    slot_indexes = F.sequence(F.lit(0), F.size("by_slot") - 1)
    slots = F.transform(slot_indexes, lambda index: F.col("by_slot")[index]).alias(
        "slots"
    )
    is_root = (F.col("run") == 0) & (F.size("slots") == 1)
    parent_digest = F.unhex(F.sha2(_concat_hex_digests(F.col("slots")), 256)).alias(
        "digest"
    )
    levels, roots = [], []
    while max_width > 1:
        grouped = nodes.groupBy("tree", parent_position.alias("run")).agg(
            digest_by_slot
        )
        level = materialize(grouped.select("tree", "run", slots))
        levels.append(level.filter(~is_root))
        roots.append(
            level.filter(is_root).select("tree", F.col("slots")[0].alias("digest"))
        )
        nodes = levels[-1].select("tree", F.col("run").alias("position"), parent_digest)
        max_width = -(-max_width // arity)
    return levels, union_by_name(*roots, nodes.select("tree", "digest"))


def _with_proofs(
    nodes: DataFrame, levels: Sequence[DataFrame], arity: int
) -> DataFrame:
    """Add a ``proof`` column with each node's left and right siblings at every level of its tree.

    Proofs are propagated top-down, so a parent's proof is shuffled once for all its children.
    """
    if not levels:
        return nodes.withColumn("proof", F.array().cast(_PROOF_SCHEMA))
    parents = _with_proofs(
        levels[0].withColumnRenamed("run", "position"), levels[1:], arity
    )
    parent_proofs = parents.selectExpr(
        "tree", "position AS run", "slots AS family", "proof"
    )
    parent_position, slot = _parent_position_and_slot(arity)
    step = F.struct(
        F.slice("family", 1, slot).alias("left"),
        F.slice("family", slot + 2, arity).alias("right"),
    )
    proof = F.coalesce(F.concat(F.array(step), "proof"), F.array().cast(_PROOF_SCHEMA))
    joined = nodes.withColumn("run", parent_position).join(
        parent_proofs, ["tree", "run"], "left"
    )
    return joined.select(*nodes.columns, proof.alias("proof"))


def build_manifest(
    df: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build a Merkle tree with one leaf per input row.

    Groups are ordered by their UTF-8 bytes, nulls first. Leaves within a group are ordered by key,
    nulls first, and then by digest. Duplicate rows each get a leaf. A single-node tree is its own
    root, but a trailing node without siblings in a wider level is hashed again. Null and empty
    fields hash differently, texts are hashed in full, and other columns are ignored. An empty input
    has no leaves and no root.
    """
    return build_manifest_from_digests(layout.leaves(df), layout)


def build_manifest_from_digests(digests: DataFrame, layout: ManifestLayout) -> Manifest:
    """Build a manifest from precomputed digests, as returned by ``ManifestLayout.leaves``."""
    leaf_digests = materialize(digests)
    groups = _index_groups(leaf_digests)
    n_groups, max_group_size = groups.agg(
        F.count("*"), coalesce_zero(F.max("n_leaves"))
    ).first()
    leaves = _assign_leaf_positions(leaf_digests, groups)
    levels, group_roots = _build_merkle_levels(leaves, max_group_size, layout.arity)
    subroots = materialize(
        group_roots.join(groups, "tree").withColumns(
            {"position": F.col("tree"), "tree": F.lit(0)}
        )
    )
    upper_levels, root_df = _build_merkle_levels(subroots, n_groups, layout.arity)
    group_proofs = _with_proofs(subroots, upper_levels, layout.arity).selectExpr(
        "group", "n_leaves", "position AS tree", "digest AS subroot", "proof"
    )
    root = root_df.agg(F.max(_to_hex("digest"))).first()[0]
    return Manifest(layout, leaves, levels, materialize(group_proofs), root)


def get_group_leaves(manifest: Manifest, groups: DataFrame) -> DataFrame:
    """Return the ``id``, ``group`` and ``digest`` of every leaf in the given groups.

    ``groups`` is a materialized subset of ``manifest.groups``.
    """
    tree_lookup = broadcast_if_small(
        groups.select("tree", "group"), _MAX_BROADCAST_GROUPS
    )
    return manifest.leaves.join(tree_lookup, "tree").select("id", "group", "digest")


def save_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new directory as Parquet. The output contains digests, not texts.

    The header is written last, so the partial output of an interrupted run cannot be loaded.
    """
    manifest.leaves.write.parquet(join_path(path, "leaves"))
    manifest.groups.write.parquet(join_path(path, "groups"))
    for index, level in enumerate(manifest.levels):
        level.write.parquet(join_path(path, "levels", str(index)))
    layout = manifest.layout
    header = manifest.leaves.sparkSession.range(0, 1, 1, 1).select(
        F.lit(list(layout.fields)).alias("fields"),
        *(
            F.lit(getattr(layout, name)).alias(name)
            for name in ("key", "group", "arity")
        ),
        F.lit(len(manifest.levels)).alias("n_levels"),
        F.lit(manifest.root).cast("string").alias("root"),
    )
    header.write.parquet(join_path(path, "header"))


def load_manifest(
    spark: SparkSession, path: str, trusted_root: str | None = None
) -> Manifest:
    """Load a saved manifest, so a copy of the dataset can be audited without the original rows.

    An attacker who can modify the copy may also be able to replace its manifest, so obtain
    ``trusted_root`` from an independent source. A root mismatch raises ``ValueError``, and forged
    digests under a matching root fail proof verification.
    """

    def read_table(*path_parts: str) -> DataFrame:
        return spark.read.parquet(join_path(path, *path_parts))

    header = read_table("header").first()
    if trusted_root is not None and header.root != trusted_root.lower():
        raise ValueError(
            f"the manifest at {path} has the root {header.root}, not {trusted_root}"
        )
    layout = ManifestLayout(
        tuple(header.fields), header.key, header.group, header.arity
    )
    levels = [read_table("levels", str(index)) for index in range(header.n_levels)]
    return Manifest(
        layout, read_table("leaves"), levels, read_table("groups"), header.root
    )


def _build_leaf_proofs(
    leaves: DataFrame, manifest: Manifest, *passthrough_cols: str
) -> DataFrame:
    groups = manifest.groups.select(
        "tree", "subroot", F.col("proof").alias("upper_proof")
    )
    proof = F.transform(
        F.concat("proof", "upper_proof"),
        lambda step: F.struct(
            *(_concat_hex_digests(step[side]).alias(side) for side in ("left", "right"))
        ),
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step.left, step.right)), ""
    )
    return (
        _with_proofs(leaves, manifest.levels, manifest.layout.arity)
        .join(broadcast_if_small(groups, _MAX_BROADCAST_GROUPS), "tree")
        .select(
            F.col("id").alias("doc_id"),
            "position",
            _to_hex("digest").alias("leaf"),
            _to_hex("subroot").alias("subroot"),
            F.lit(manifest.root).cast("string").alias("root"),
            proof.alias("proof"),
            *passthrough_cols,
        )
        .withColumn("proof_sha256", F.sha2(siblings, 256))
    )


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return a publishable inclusion proof for each leaf.

    Each row has ``doc_id``, ``position``, ``leaf``, ``subroot`` and ``root``. ``proof`` has one
    step per level, with the hex digests of the ``left`` and ``right`` siblings. ``proof_sha256`` is
    the SHA-256 of those digests concatenated in order.
    """
    return _build_leaf_proofs(manifest.leaves, manifest)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the hex root from a hex leaf digest and its proof. Return null for a null leaf."""
    return F.aggregate(
        proof, leaf, lambda acc, step: F.sha2(F.concat(step.left, acc, step.right), 256)
    )


def audit_dataset(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Verify a copy of the dataset against its manifest.

    Return the output of ``build_inclusion_proofs`` with three extra columns. ``folded_root`` is
    recomputed from the copy's row and the original siblings, and ``verified`` indicates whether it
    matches the root. ``status`` is ``intact``, ``changed`` or ``missing``; a key found only in the
    copy gets a row with status ``added``. For duplicate keys, including null, a leaf is compared to
    the row with the same digest, falling back to the row with the smallest digest.
    """
    actual = materialize(manifest.layout.leaves(df).drop("group").distinct())
    exact_lookup = actual.withColumn("equal", F.col("digest"))
    min_digests = materialize(
        actual.groupBy("id").agg(F.min("digest").alias("smallest"))
    )
    matched = join_null_safe(manifest.leaves, exact_lookup, ["id", "digest"], "left")
    matched = join_null_safe(matched, min_digests, ["id"], "left")
    observed = matched.select(
        *manifest.leaves.columns, F.coalesce("equal", "smallest").alias("seen")
    )
    is_verified = holds(F.col("folded_root") == F.col("root"))
    status = (
        F.when(is_verified, "intact")
        .when(F.col("seen").isNull(), "missing")
        .otherwise("changed")
    )
    audited = (
        _build_leaf_proofs(observed, manifest, "seen")
        .withColumn("folded_root", folded_root(_to_hex("seen"), F.col("proof")))
        .withColumns({"verified": is_verified, "status": status})
    )
    added = join_null_safe(
        min_digests, manifest.leaves.select("id").distinct(), ["id"], "left_anti"
    )
    return union_by_name(
        audited.drop("seen"),
        added.selectExpr("id AS doc_id", "false AS verified", "'added' AS status"),
    )
