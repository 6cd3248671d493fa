import random
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from gridtally.llm import minhash, near_duplicates
from gridtally.llm.near_duplicates import (
    _build_star_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gridtally.llm.queries import near_duplicate_components
from gridtally.llm.specifications import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.llm import corpus
from tests.llm.corpus import (
    INVALID_KEY_ROWS,
    index_by_doc_id,
    replace_words,
    make_df,
    make_text,
    records,
)


def brute_force_near_duplicates(rows):
    conn = duckdb.connect()
    conn.register("documents", corpus.table(rows).select(["doc_id", "text"]))
    result = conn.sql(NEAR_DUPLICATE_COMPONENTS_SQL).to_arrow_table().to_pylist()
    return {row["doc_id"]: row for row in result}


def test_components_match_brute_force_on_sample_and_edge_cases(spark, tmp_path):
    boundary_texts = [
        make_text(1, 7),
        make_text(1, 8),
        make_text(2, 6),
        make_text(2, 7),
    ]
    texts = [
        *boundary_texts,
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        "É a",
        "é a",
    ]
    rows = [*corpus.sample_rows(), *((-1 - n, text) for n, text in enumerate(texts))]

    actual = index_by_doc_id(
        near_duplicate_components(spark, corpus.write_corpus(tmp_path, documents=rows))
    )

    assert actual == brute_force_near_duplicates(rows)
    assert [actual[n]["component_id"] for n in (-1, -2, -3, -4)] == [-2, -2, -3, -4]


def test_finds_non_hub_edges_across_small_blocks(spark):
    """The hubs (lowest IDs) share LSH buckets with all variants but are near-duplicates of none."""
    base_text = make_text(5, 150)
    rng = random.Random(0)
    hubs = [
        replace_words(base_text, *rng.sample(range(150), 7), mark=f"hub{n}_")
        for n in range(40)
    ]
    variants = [
        replace_words(base_text, *rng.sample(range(150), 2 + n % 6), mark=f"v{n}_")
        for n in range(90)
    ]
    chain = [
        " ".join(make_text(6, 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    rng.shuffle(chain)
    rows = [*enumerate([*hubs, *variants, *chain])]
    expected = brute_force_near_duplicates(rows)

    actual = index_by_doc_id(
        find_near_duplicate_groups(make_df(spark, rows), block_shingles=5000)
    )

    sizes = Counter(row["component_id"] for row in expected.values())
    assert (
        sizes[130] == len(chain) and len(sizes) > 60 and sorted(sizes.values())[-2] > 10
    )
    assert actual == expected


def test_tiled_comparison_is_exact_for_small_vocabulary(spark, monkeypatch):
    """With unigram shingles from a 15-word vocabulary, no shingle is rare and no hub is central."""
    rng, edge_counts = random.Random(1), []
    sets = [set(rng.sample(range(15), rng.randint(8, 10))) for _ in range(160)]
    expected = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
            merged_ids = expected[i], expected[j]
            expected = [
                min(merged_ids) if group_id in merged_ids else group_id
                for group_id in expected
            ]
    original_roots = near_duplicates._roots

    def roots_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_roots(edges_df)

    monkeypatch.setattr(near_duplicates, "_roots", roots_spy)
    docs_df = make_df(
        spark, [(n, " ".join(map(str, words))) for n, words in enumerate(sets)]
    )
    actual = index_by_doc_id(
        find_near_duplicate_groups(docs_df, shingle_words=1, block_shingles=20_000)
    )

    assert [actual[n]["component_id"] for n in range(len(sets))] == expected
    assert len(set(expected)) > 20 and edge_counts[-1] > 10


def test_large_near_duplicate_cluster_needs_few_tile_assignments(spark, monkeypatch):
    rng = random.Random(2)
    original_tiles = near_duplicates._tiles
    assignment_counts = []
    edits = [rng.sample(range(100), rng.choice([1, 2, 3, 6, 9])) for _ in range(2000)]
    texts = [
        replace_words(make_text(7, 100), *positions, mark=f"e{rng.randrange(60)}_")
        for positions in edits
    ]

    def tiles_spy(*args):
        assignment_counts.extend(
            original_tiles(*args).selectExpr("sum(size(tiles))").first()
        )
        return original_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    find_near_duplicate_groups(
        make_df(spark, [*enumerate(texts)]), block_shingles=40_000
    )

    assert assignment_counts[0] < 3 * len(texts)


def test_star_edge_count_is_linear_in_bucket_size(spark):
    buckets_df = spark.range(1, 1001).selectExpr("id", "array(0L, -1L, id) AS buckets")

    assert sorted(map(tuple, _build_star_edges(buckets_df).collect())) == [
        (1, n) for n in range(2, 1001)
    ]


@pytest.mark.parametrize("n_words", [8, 24, 404])
def test_densified_minhash_estimates_jaccard_similarity(n_words):
    n_prefix_words = 4 + (n_words - 4) * 3 // 4
    texts = [
        make_text(seed, size)
        for seed in range(200)
        for size in (n_words, n_prefix_words)
    ]

    signatures = minhash.compute_signatures(
        *minhash.shingle_sets(pa.array(texts), 5), 128
    )

    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        0.75, abs=0.015
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, make_text(4)),
        (None, make_text(4)),
        *INVALID_KEY_ROWS[1:],
    ]
    docs_df = make_df(
        spark,
        [
            *expected_rows,
            *INVALID_KEY_ROWS[:2],
            (5, make_text(4).upper()),
            (5, make_text(4)),
        ],
    )

    groups_df = find_near_duplicate_groups(docs_df)

    assert groups_df.count() == 13
    deduplicated = records(drop_near_duplicates(docs_df, groups_df))
    assert sorted(deduplicated, key=str) == sorted(
        records(make_df(spark, expected_rows)), key=str
    )
