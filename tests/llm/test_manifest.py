"""Tests for the manifest against a reference Merkle tree sorted and hashed in memory."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from playtally.llm.bitmaps import build_bitmaps, with_ranks
from playtally.llm.manifest import (
    ManifestLayout,
    audit_dataset,
    build_manifest,
    build_inclusion_proofs,
    load_manifest,
    save_manifest,
)
from playtally.llm.manifest_versions import compare_manifests, update_manifest
from tests.llm.corpus import prose, table
from tests.rows import values

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EXTREME_IDS = [
    -(2**63),
    -4097,
    -65,
    -64,
    -1,
    0,
    63,
    64,
    4095,
    4096,
    2**30,
    2**48,
    2**63 - 1,
]


def sha256_concat(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_concat(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes, arity):
    """Return the root hash and, for each leaf, the sibling hashes on its path to the root."""
    siblings, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(siblings):
            group_index, offset = divmod(leaf_index // span, arity)
            proof += groups[group_index][:offset] + groups[group_index][offset + 1 :]
        nodes, span = [sha256_concat(*group) for group in groups], span * arity
    return nodes[0], siblings


def reference_proofs(rows, arity=8):
    """Return sorted (id, leaf, subroot, root, proof digest) tuples."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        groups[row[2] is not None, (row[2] or "").encode()].append(row)
    sorted_groups = [groups[group_key] for group_key in sorted(groups)]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, members)), arity)
        for members in sorted_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    proofs = [
        (
            row[0],
            leaf_of(row),
            subroot,
            root,
            sha256_concat(*leaf_proof, *subroot_proof),
        )
        for members, (subroot, siblings), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(members, siblings)
    ]
    return sorted(proofs, key=lambda row: (row[0] is not None, row))


def collect_proofs(manifest):
    return values(
        build_inclusion_proofs(manifest),
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
    )


def test_bitmap_ranks_match_sorted_positions(spark):
    rng = random.Random(0)
    sparse_ids = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    ids = {
        0: [*range(-5000, 9000, 3)],
        1: EXTREME_IDS + sparse_ids,
        2: [*range(4096, 8192)],
    }
    members_df = table(
        spark, [(n, key) for n in ids for key in ids[n]], "bitmap long, id long"
    )
    members_df = members_df.select("bitmap", "id").repartition(3)
    bitmaps_df = build_bitmaps(members_df)
    expected = [(n, key, rank) for n in ids for rank, key in enumerate(sorted(ids[n]))]
    assert (
        values(with_ranks(members_df, bitmaps_df), "bitmap", "id", "rank") == expected
    )
    assert bitmaps_df.filter("bitmap = 2").count() == 1


def test_edge_case_rows_match_reference_tree(spark):
    sizes = {
        "en": 73,
        "de": 64,
        "é": 9,
        "z": 8,
        "": 2,
        None: 1,
        "～": 1,
        "😀": 1,
        "E": 1,
    }
    rows = [
        (7 * n, "web", lang, n, prose(n, 5))
        for lang in sizes
        for n in range(sizes[lang])
    ]
    rows += [(doc_id, None, "fr", None, "ünï") for doc_id in EXTREME_IDS]
    rows += [(None, "", "en", 0, text) for text in (None, "", "-", "-")]
    rows += [rows[3]] * 3 + [(21, "web", "en", -1, prose(0, 100_000))]
    assert collect_proofs(
        build_manifest(table(spark, rows, SCHEMA))
    ) == reference_proofs(rows)


def test_single_row_root_equals_leaf_hash(spark):
    row = (5, "a", "en", 1, "x")
    assert collect_proofs(build_manifest(table(spark, [row], SCHEMA))) == [
        (5, *[leaf_of(row)] * 3, sha256_concat())
    ]
    assert leaf_of(row) == sha256_concat("1:51:a2:en1:11:x")


def test_audit_detects_changed_missing_and_added_rows(spark):
    rows = [(n, "web", "de" if n % 3 else "en", 3, f"text {n}") for n in range(6)]
    manifest = build_manifest(table(spark, rows, SCHEMA), ManifestLayout(arity=2))
    assert collect_proofs(manifest) == reference_proofs(rows, arity=2)
    tampered_row = (1, "web", "de", 3, "Text 1")
    tampered_df = table(
        spark,
        [rows[0], tampered_row, *rows[3:], rows[3], (9, None, None, None, None)],
        SCHEMA,
    )
    tampered_root = reference_proofs([rows[0], tampered_row, *rows[2:]], arity=2)[0][3]
    assert values(
        audit_dataset(manifest, tampered_df),
        "doc_id",
        "status",
        "verified",
        "folded_root",
    ) == [
        (0, "intact", True, manifest.root),
        (1, "changed", False, tampered_root),
        (2, "missing", False, None),
        *((n, "intact", True, manifest.root) for n in (3, 4, 5)),
        (9, "added", False, None),
    ]


def test_saved_manifest_round_trips_and_forged_leaf_fails_audit(spark, tmp_path):
    rows = [(n, "web", "de" if n else None, 3, f"text {n}") for n in range(4)]
    original = build_manifest(table(spark, rows, SCHEMA), ManifestLayout(arity=2))
    save_manifest(original, str(tmp_path))
    loaded = load_manifest(spark, str(tmp_path), original.root)
    assert loaded.layout == original.layout and collect_proofs(
        loaded
    ) == reference_proofs(rows, arity=2)
    with pytest.raises(ValueError, match="has the root"):
        load_manifest(spark, str(tmp_path), sha256_concat("another"))
    with pytest.raises(AnalysisException, match="already exists"):
        save_manifest(original, str(tmp_path))

    # Tamper with one text and forge its leaf hash to match.
    tampered_df = table(spark, [*rows[:3], (3, "web", "de", 3, "other")], SCHEMA)
    forged_leaves_df = loaded.leaves.drop("digest").join(
        original.layout.leaves(tampered_df).drop("group"), "id"
    )
    audit_df = audit_dataset(replace(loaded, leaves=forged_leaves_df), tampered_df)
    assert values(audit_df, "doc_id", "verified") == [(n, n < 3) for n in range(4)]


def test_update_matches_full_rebuild_and_diff_lists_changes(spark):
    def make_row(doc_id, lang, text="same"):
        return doc_id, "web", lang, None, text

    unchanged_rows = [make_row(0, "fr"), make_row(1, "en")]
    stale_rows = [
        make_row(2, "en"),
        make_row(2, "en"),
        make_row(3, "en"),
        make_row(4, "de"),
        make_row(5, "en"),
        make_row(None, "en"),
    ]
    upsert_rows = [
        make_row(3, "en", prose(0, 50_000)),
        make_row(4, None),
        make_row(5, "en"),
        *[make_row(6, "en", "")] * 2,
    ]
    old = build_manifest(table(spark, unchanged_rows + stale_rows, SCHEMA))
    deletes_df = table(spark, [(2,), (2,), (5,), (None,), (99,)], "doc_id long")
    new = update_manifest(old, table(spark, upsert_rows, SCHEMA), deletes_df)
    assert collect_proofs(new) == reference_proofs(unchanged_rows + upsert_rows)
    assert values(compare_manifests(old, new)) == [
        (None, "removed", 1, 0),
        (2, "removed", 2, 0),
        (3, "changed", 1, 1),
        (4, "changed", 1, 1),
        (6, "added", 0, 2),
    ]
    assert values(compare_manifests(new, new)) == []
    with pytest.raises(ValueError, match="different layouts"):
        compare_manifests(old, replace(new, layout=ManifestLayout(arity=2)))


def test_empty_table_has_no_root(spark, tmp_path):
    empty_df = table(spark, [], SCHEMA)
    manifest = build_manifest(empty_df)
    save_manifest(manifest, str(tmp_path))
    assert collect_proofs(load_manifest(spark, str(tmp_path))) == []
    assert manifest.root is None and audit_dataset(manifest, empty_df).collect() == []
    unchanged = update_manifest(manifest, empty_df)
    assert (
        unchanged.root is None and values(compare_manifests(manifest, unchanged)) == []
    )
    with pytest.raises(ValueError, match="two children"):
        ManifestLayout(arity=1)
