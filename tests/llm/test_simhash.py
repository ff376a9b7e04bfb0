"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stepwell.llm import plans
from stepwell.llm.components import EDGE_SCHEMA, connected_components
from stepwell.llm.simhash import (
    PigeonringSearch,
    drop_near_duplicates,
    near_duplicate_groups,
)
from stepwell.llm.sources import read_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import make_corpus, generate_text, with_edge_case_rows
from tests.plan_shapes import collect_executed_nodes


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(
    fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {value: min(group) for value, group in groups.items()}


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_component_roots(fingerprints, 2)
    ids_by_root = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[value], []).extend(
            [] if doc_id is None else [doc_id]
        )
    return [
        (doc_id, value, min(ids_by_root[roots[value]], default=None))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows():
    original = generate_text(1, 3000)
    return with_edge_case_rows(
        [
            original,
            generate_text(2, 80),
            original.upper(),
            f"{original} more",
            generate_text(3, 200_000),
        ]
    )


def test_groups_match_reference_on_edge_case_rows(rows):
    actual = near_duplicate_groups(make_corpus(rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        expected_groups(rows),
    )
    assert sorted(row.doc_id for row in actual if row.component_id == 0) == [0, 0, 2, 3]


def test_drop_near_duplicates_keeps_one_row_per_group(rows):
    deduplicated_df = drop_near_duplicates(
        make_corpus(rows).withColumnRenamed("lang", "row")
    )
    groups = expected_groups(rows)
    roots = reference_component_roots([value for _, value, _ in groups], 2)
    expected = {(roots[value], component_id) for _, value, component_id in groups}
    assert_same_rows(
        [
            (roots[reference_simhash(row.text)], row.doc_id)
            for row in deduplicated_df.collect()
        ],
        expected,
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row", "source", "n_chars"]


def test_near_duplicates_plan_matches_reference_on_full_corpus(spark, medium_dir):
    expected = expected_groups(
        read_documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert_same_rows(plans.near_duplicates(spark, medium_dir).collect(), expected_hex)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 1024), (1, 1024), (2, 1024), (2, 20), (4, 1024)],
)
def test_pigeonring_search_preserves_connectivity_in_dense_clusters(
    spark, max_distance, max_bucket
):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(900)
    )
    fingerprints = list({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    roots = dict(
        connected_components(
            PigeonringSearch(max_distance).links(fingerprints_df, max_bucket)
        ).collect()
    )
    assert {
        value: roots.get(value, value) for value in fingerprints
    } == reference_component_roots(fingerprints, max_distance)


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
        (path[1], path[0]),
    ]
    roots = connected_components(session.createDataFrame(edges, EDGE_SCHEMA)).collect()
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in [*range(1001, 3000), 5000]),
    ]
    assert sorted(roots) == expected


def test_text_column_is_pruned_from_shuffle_unless_selected(spark, out):
    make_corpus([(1, generate_text(1, 60)), (2, generate_text(1, 60))]).write.parquet(
        out
    )
    groups_df = near_duplicate_groups(spark.read.parquet(out))

    def shuffles_text_column(df) -> bool:
        return any(
            "text" in node.schema().toDDL()
            for node in collect_executed_nodes(df)
            if node.nodeName() == "Exchange"
        )

    assert shuffles_text_column(groups_df) and not shuffles_text_column(
        groups_df.select("doc_id", "component_id")
    )
