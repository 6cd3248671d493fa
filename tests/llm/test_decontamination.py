import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtally.llm import decontamination
from gridtally.llm.alignment import align
from gridtally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from gridtally.llm.queries import benchmark_contamination
from gridtally.storage.workspace import stage_to_parquet
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    replace_words,
    make_df,
    make_text,
    records,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def best_local_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@pytest.fixture
def aligned_pairs(monkeypatch):
    pairs = []
    original_aligned = decontamination._aligned

    def aligned_spy(df):
        pairs.extend(records(df))
        return original_aligned(df)

    monkeypatch.setattr(decontamination, "_aligned", aligned_spy)
    return pairs


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_full_matrix_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))

    assert (
        score
        == best_local_alignment_score(item, passage)
        == best_local_alignment_score(item, passage[start:end])
    )


def test_detects_exact_and_fuzzy_matches_and_preserves_clean_docs(spark):
    item = make_text(100, 40)
    long_item = make_text(101, 200)
    cjk_item = "東京都の人口は日本で一番多いですか"
    words = item.split()
    contaminated_texts = {
        30: f"{make_text(30, 500)} {item} {make_text(31)}",
        31: " | ".join(words).upper(),
        32: replace_words(item, *range(4, 40, 5)),
        33: " ".join([*words[:10], "two", "more", *words[10:25], *words[28:]]),
        34: f"{make_text(34, 200_000)} {item}",
        35: " ".join(long_item.split()[50:63]),
        36: f"問題：{cjk_item}。",
        None: item,
    }
    clean_rows = [
        *EDGE_CASE_ROWS,
        (40, " ".join(words[:7])),
        (41, " ".join(reversed(words))),
    ]
    docs_df = make_df(
        spark, [*clean_rows, *contaminated_texts.items(), (30, contaminated_texts[30])]
    )
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, cjk_item),
        (3, None),
        (4, "two words"),
    ]

    matches_df = stage_to_parquet(
        find_contamination(docs_df, make_df(spark, items, "benchmark"))
    )

    actual = {
        doc_id: tuple(row.values())[1:]
        for doc_id, row in index_by_doc_id(matches_df).items()
    }
    assert actual == {
        30: (1, 80, 1.0, 500, 540),
        31: (1, 80, 1.0, 0, 40),
        32: (1, 57, 57 / 80, 0, 39),
        33: (1, 69, 69 / 80, 0, 39),
        34: (1, 80, 1.0, 200_000, 200_040),
        35: (2, 26, 26 / 400, 0, 13),
        36: (None, 34, 1.0, 2, 19),
        None: (1, 80, 1.0, 0, 40),
    }
    flags = records(flag_contaminated(docs_df, matches_df))
    assert len(flags) == len(clean_rows) + len(contaminated_texts) + 1
    assert all(
        row["contaminated"] == (row["doc_id"] in contaminated_texts) for row in flags
    )
    assert index_by_doc_id(drop_contaminated(docs_df, matches_df)) == index_by_doc_id(
        make_df(spark, clean_rows)
    )


def test_keeps_seeds_for_high_frequency_edited_item(spark):
    item = make_text(1000, 30)
    edited_item = replace_words(item, 5, 11, 17, 23)
    rows = [
        (n, f"{make_text(n)} {edited_item}" if n % 3 == 0 else make_text(n))
        for n in range(300)
    ]

    matches_df = find_contamination(
        make_df(spark, rows), make_df(spark, [(1, item)], "benchmark")
    )

    assert sorted(index_by_doc_id(matches_df)) == list(range(0, 300, 3))


def test_long_item_does_not_widen_short_item_passages(spark, aligned_pairs):
    short_item = make_text(1000, 20)
    long_item = make_text(1001, 3000)
    rows = [
        (1, f"{make_text(1, 5000)} {short_item} {make_text(2, 5000)}"),
        (2, f"{make_text(3, 50)} {long_item}"),
    ]
    benchmark_df = make_df(spark, [(1, short_item), (2, long_item)], "benchmark")

    matches_df = find_contamination(make_df(spark, rows), benchmark_df)

    actual = sorted(tuple(row.values()) for row in records(matches_df))
    assert actual == [(1, 1, 40, 1.0, 5000, 5020), (2, 2, 6000, 1.0, 50, 3050)]
    assert (
        max(len(pair["words"]) for pair in aligned_pairs if pair["item_id"] == 1)
        <= 7 * 20
    )


def test_deduplicates_passages_before_alignment(spark, aligned_pairs):
    item = make_text(1000, 20)
    rows = [
        (n, f"{'filler ' * 60 * n} {make_text(1, 70)} {item} {make_text(2, 70)}")
        for n in range(50)
    ]

    matches = index_by_doc_id(
        find_contamination(
            make_df(spark, rows), make_df(spark, [(1, item)], "benchmark")
        )
    )

    assert [matches[n]["word_start"] for n in range(50)] == [
        60 * n + 70 for n in range(50)
    ]
    assert len(aligned_pairs) == 1


def test_flags_sample_docs_containing_benchmark_items(spark):
    items = corpus.sample_rows("benchmark")

    flags = index_by_doc_id(benchmark_contamination(spark, corpus.sample_dir()))

    exact_matches = {
        n: [i for i, item in items if item in text] for n, text in corpus.sample_rows()
    }
    assert sum(map(bool, exact_matches.values())) > 10
    assert all(
        set(exact_matches[n]) <= set(flags[n]["item_ids"]) for n in exact_matches
    )
    assert (
        sum(flags[n]["contaminated"] for n in exact_matches if not exact_matches[n])
        <= 3
    )


def test_empty_tables_return_no_matches(spark, tmp_path):
    assert benchmark_contamination(spark, corpus.write_corpus(tmp_path)).count() == 0
    assert (
        find_contamination(
            make_df(spark, EDGE_CASE_ROWS), make_df(spark, [], "benchmark")
        ).count()
        == 0
    )
