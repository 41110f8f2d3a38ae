"""Test SimHash fingerprints against a reference and clusters against an all-pairs comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from shoplake.llm import queries
from shoplake.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    make_corpus,
    collect_ids_and_texts,
    edge_case_rows,
    random_text,
    sample_dir,
    sample_rows,
)
from tests.support import assert_rows_equal, make_df


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def expected_clusters(rows: list[tuple], max_distance: int = 4) -> list[tuple]:
    cluster_ids, unvisited = {}, {value for _, value in rows}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        doc_ids = [
            doc_id for doc_id, value in rows if value in members and doc_id is not None
        ]
        cluster_ids |= dict.fromkeys(members, min(doc_ids, default=None))
    return [(doc_id, value, cluster_ids[value]) for doc_id, value in rows]


def test_sample_clusters_match_all_pairs_reference(spark):
    rows = [
        (row["doc_id"], fingerprint(row["text"])) for row in sample_rows("documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in expected_clusters(rows)
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample_dir()), expected)


def test_edge_case_fingerprints_and_clusters_match_reference(cluster_like):
    expected = expected_clusters(
        [(doc_id, fingerprint(text)) for doc_id, text in edge_case_rows()]
    )
    clusters_df = find_near_duplicate_groups(
        make_corpus(cluster_like, edge_case_rows())
    ).drop("text_hash", "root")
    assert_rows_equal(
        clusters_df,
        [
            (doc_id, to_signed_int64(value), cluster_id)
            for doc_id, value, cluster_id in expected
        ],
    )


@pytest.mark.parametrize(("segments", "distance"), [(2, 4), (3, 4), (4, 2)])
def test_clustering_handles_transitive_matches_and_skewed_buckets(
    cluster_like, segments, distance
):
    rng = random.Random(segments)

    def flip_bits(value: int, count: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(500):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice([distance, distance, distance + 1]))
        )
    fingerprints += [
        flip_bits(fingerprints[0], rng.randrange(10), bit_width=30) for _ in range(700)
    ]
    rows = list(
        zip(rng.sample(range(10_000), len(fingerprints)), fingerprints, strict=True)
    )
    fingerprints_df = make_df(
        cluster_like,
        [(n, to_signed_int64(v)) for n, v in rows],
        "doc_id long, fingerprint long",
    )
    expected = [
        (doc_id, to_signed_int64(value), cluster_id)
        for doc_id, value, cluster_id in expected_clusters(rows, distance)
    ]
    assert_rows_equal(
        group_fingerprints(fingerprints_df, distance, segments).drop("root"), expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = random_text(1, 3_000)
    other_text = random_text(2, 100)
    rows = [
        (7, text),
        (3, text + " more"),
        (9, text.upper()),
        (5, other_text),
        (5, other_text),
        (8, None),
    ]
    rows += [(10, ""), (None, other_text), (None, "lone"), (None, "lone"), (5, "x")]
    docs = make_corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        collect_ids_and_texts(deduped_df),
        [rows[1], rows[3], rows[5], (None, "lone"), (5, "x")],
    )
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
