import random
import tracemalloc
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm import toxicity
from gridtally.llm.queries import toxicity_scores
from gridtally.llm.toxicity import drop_toxic, fit_toxicity_model
from gridtally.llm.training import bounded_sample
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    index_by_doc_id,
    make_df,
    make_text,
    records,
)

# Both insults are made up for the tests.
INSULTS = "snorglewitz", "quabbrock"


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [
        (n, f"{INSULTS[n % 2]} {make_text(n)} {INSULTS[n % 2]}")
        for n in range(100, 140)
    ]
    clean_rows = [(n, make_text(n)) for n in range(140, 400)]
    labels = [
        *((n, 1, 1) for n, _ in toxic_rows),
        *((n, 1, 0) for n, _ in [*clean_rows, *EDGE_CASE_ROWS]),
    ]
    labels += [(None, 1, 1), (20, 1, None), (404, 1, 1), labels[0]]
    docs = make_df(
        spark, [*toxic_rows, *clean_rows, *EDGE_CASE_ROWS, *INVALID_KEY_ROWS]
    )
    return fit_toxicity_model(
        docs, make_df(spark, labels, "labels"), max_rows_per_class=200
    )


def test_model_generalizes_to_unseen_misspellings(spark, model):
    last_words = [
        "Snorglewitz!",
        "snorgglewitz",
        "sn0rglewitzes",
        "QUABBROK",
        "harmless",
    ]
    docs = make_df(
        spark, [(n, f"{make_text(n, 10)} {word}") for n, word in enumerate(last_words)]
    )

    scores = index_by_doc_id(docs.select("doc_id", model.score("text").alias("score")))

    assert [scores[n]["score"] > 0.5 for n in range(5)] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_model_learns_hundreds_of_distinct_insults(spark):
    # The insults are made up for the test.
    insults = [
        "".join(random.Random(n).choices(ascii_lowercase, k=10)) for n in range(400)
    ]
    occurrences = insults[:200] * 5 + insults[200:] * 4
    toxic_texts = [
        make_text(n, 10) + f" {insult}" * 3 for n, insult in enumerate(occurrences)
    ]
    texts = [*toxic_texts, *(make_text(n) for n in range(2000, 3600))]
    labels = make_df(
        spark, [(n, 1, int(n < len(toxic_texts))) for n in range(len(texts))], "labels"
    )
    unseen_rows = [
        (n, make_text(4000 + n, 10) + f" {insult}" * 3)
        for n, insult in enumerate(insults)
    ]

    model = fit_toxicity_model(make_df(spark, [*enumerate(texts)]), labels)

    assert drop_toxic(make_df(spark, unseen_rows), model).count() == 0
    assert drop_toxic(make_df(spark, INVALID_KEY_ROWS), model).count() == len(
        INVALID_KEY_ROWS
    )


def test_toxic_span_scores_equally_at_start_and_end_of_long_text(spark, model):
    clean_text = make_text(1, 200_000)
    toxic_text = " quabbrock " * 10_000
    docs = make_df(spark, [(0, clean_text + toxic_text), (1, toxic_text + clean_text)])

    suffix_score, prefix_score = (
        score for (score,) in docs.select(model.score("text")).collect()
    )

    assert suffix_score == prefix_score > 0.5


def test_scores_are_independent_of_chunk_size(model, monkeypatch):
    texts = pa.array(
        [*corpus.EDGE_CASE_TEXTS[:-1], f"{make_text(1)} {INSULTS[0]}", INSULTS[1] * 9]
    )
    expected = model._score_texts(texts)

    monkeypatch.setattr(toxicity, "_CHARACTERS_PER_STEP", 5)

    assert model._score_texts(texts) == expected


def test_scoring_very_long_word_has_bounded_peak_memory(model):
    texts = pa.array([np.random.default_rng(0).bytes(2**22).hex()])

    tracemalloc.start()
    (score,) = model._score_texts(texts).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert 0 <= score <= 1 and peak_bytes < 25 * texts.nbytes


def test_drop_toxic_preserves_clean_edge_case_rows(spark, model):
    clean_rows = [*EDGE_CASE_ROWS, *INVALID_KEY_ROWS]

    filtered_df = drop_toxic(
        make_df(spark, [*clean_rows, (50, "you quabbrock")]), model
    )

    assert records(filtered_df) == records(make_df(spark, clean_rows))


def test_model_is_accurate_on_held_out_set_without_label_leakage(spark, tmp_path):
    labels = corpus.sample_rows("labels")
    held_out = {
        n: toxic for n, _, toxic in labels if zlib.crc32(str(n).encode()) % 5 == 0
    }
    flipped_labels = [
        (n, 1, 1 - toxic if n in held_out else toxic) for n, _, toxic in labels
    ]
    folder = corpus.write_corpus(
        tmp_path, documents=corpus.sample_rows(), labels=flipped_labels
    )

    scores = index_by_doc_id(toxicity_scores(spark, folder))

    assert (
        np.mean([scores[n]["predicted"] == toxic for n, toxic in held_out.items()])
        > 0.97
    )
    assert {n for n, _, _ in labels if scores[n]["held_out"]} == set(held_out)
    assert scores == index_by_doc_id(toxicity_scores(spark, corpus.sample_dir()))


def test_model_trained_without_labels_drops_no_rows(spark):
    model = fit_toxicity_model(make_df(spark, []), make_df(spark, [], "labels"))

    assert drop_toxic(make_df(spark, INVALID_KEY_ROWS), model).count() == len(
        INVALID_KEY_ROWS
    )
    assert drop_toxic(make_df(spark, []), model).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 9000, 1, n), 9000, 50, seed=0) for n in (1, 7)
    )

    assert (
        records(single_partition_df) == records(multi_partition_df)
        and single_partition_df.count() == 50
    )
