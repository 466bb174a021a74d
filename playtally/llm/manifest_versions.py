"""Incrementally update a manifest and diff the manifests of two dataset releases.

Both operations use stored digests, so the texts of unchanged rows are never re-read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.manifest import (
    Manifest,
    get_group_leaves,
    build_manifest_from_digests,
)
from playtally.operators.joins import join_null_safe, union_by_name
from playtally.sources.workspace import materialize


def update_manifest(
    manifest: Manifest, upserts: DataFrame, deletes: DataFrame | None = None
) -> Manifest:
    """Apply upserts and deletes, giving the same result as a full ``build_manifest``.

    ``upserts`` replace all leaves with the same key in any group, or are inserted if the key is
    new. Keys in ``deletes`` are removed unless they also appear in ``upserts``. Keys are matched
    null-safely, duplicate rows each get a leaf, and other columns are ignored. An empty change set
    leaves the root unchanged.
    """
    layout = manifest.layout
    new_leaves = materialize(layout.leaves(upserts))
    stale_ids = new_leaves.select("id")
    if deletes is not None:
        stale_ids = stale_ids.union(deletes.select(F.col(layout.key).cast("long")))
    existing_leaves = get_group_leaves(manifest, manifest.groups)
    unchanged = join_null_safe(
        existing_leaves, materialize(stale_ids.distinct()), ["id"], "left_anti"
    )
    return build_manifest_from_digests(unchanged.unionByName(new_leaves), layout)


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return ``doc_id``, ``status``, ``n_removed`` and ``n_added`` per key whose leaves differ.

    The status is ``added`` if the key only gained leaves, ``removed`` if it only lost leaves, and
    ``changed`` otherwise, such as after a move to another group. Duplicate rows are counted
    individually, and null is a valid key. Groups with matching subroots are skipped. The result is
    empty if the manifests are identical or both empty.
    """
    if old.layout != new.layout:
        raise ValueError(
            f"the manifests have different layouts: {old.layout} and {new.layout}"
        )

    def get_changed_group_leaves(
        manifest: Manifest, other: Manifest, sign: int
    ) -> DataFrame:
        join_keys = ["group", "subroot"]
        groups = join_null_safe(
            manifest.groups, other.groups.select(*join_keys), join_keys, "left_anti"
        )
        return get_group_leaves(manifest, materialize(groups)).withColumn(
            "gain", F.lit(sign)
        )

    delta = F.col("gain")
    status = F.when(F.col("n_removed") == 0, "added").when(
        F.col("n_added") == 0, "removed"
    )
    return (
        union_by_name(
            get_changed_group_leaves(old, new, -1),
            get_changed_group_leaves(new, old, 1),
        )
        .groupBy("id", "group", "digest")
        .agg(F.sum(delta).alias("gain"))
        .filter(delta != 0)
        .groupBy(F.col("id").alias("doc_id"))
        .agg(
            F.sum(F.greatest(-delta, F.lit(0))).alias("n_removed"),
            F.sum(F.greatest(delta, F.lit(0))).alias("n_added"),
        )
        .select(
            "doc_id",
            status.otherwise("changed").alias("status"),
            "n_removed",
            "n_added",
        )
    )
