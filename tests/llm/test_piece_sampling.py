import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import piece_sampling
from gridtally.llm.piece_sampling import PieceCodec, decode_pieces, encode_pieces
from gridtally.llm.queries import PIECE_MODEL, sampled_pieces
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    index_by_doc_id,
    make_df,
    make_text,
    records,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(corpus.tokenizer_file(PIECE_MODEL), alpha=0.2)


def enumerate_segmentations(text, vocab):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in vocab:
            yield from (
                (vocab[text[:end]], *rest)
                for rest in enumerate_segmentations(text[end:], vocab)
            )


def test_sentencepiece_decodes_sampled_pieces_to_original_text(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + doc_id, text) for doc_id, text in corpus.sample_rows()),
    ]
    processor = sentencepiece.SentencePieceProcessor(
        model_file=corpus.tokenizer_file(PIECE_MODEL)
    )

    actual = index_by_doc_id(
        sampled_pieces(spark, corpus.write_corpus(tmp_path, documents=rows))
    )

    assert len(actual) == len(rows)
    for doc_id, text in rows:
        ids = actual[doc_id]["piece_ids"]
        assert (None if ids is None else processor.decode(ids) or "") == text
        assert actual[doc_id]["lossless"] and actual[doc_id]["n_pieces"] == len(
            ids or []
        )


def test_sampled_segmentations_follow_exact_distribution(spark, codec):
    vocab = {piece: piece_id for piece_id, piece in codec.spellings.items()}
    paths = list(enumerate_segmentations(" other", vocab))
    weights = np.exp([codec.log_weights[list(path)].sum() for path in paths])
    docs_df = spark.range(40_000).selectExpr("id AS doc_id", "'other' AS text")

    observed = Counter(
        tuple(row["piece_ids"]) for row in records(encode_pieces(docs_df, codec))
    )

    assert len(paths) > 20 and set(observed) <= set(paths)
    counts = np.array([observed[path] for path in paths])
    expected = 40_000 * weights / weights.sum()
    assert (
        np.abs(counts - expected) <= 4 * np.sqrt(expected * (1 - expected / 40_000)) + 1
    ).all()


def test_sampling_depends_only_on_text_key_and_seed(spark, codec):
    rows = [(doc_id, make_text(doc_id % 3)) for doc_id in range(12)]

    def encode_rows(input_rows, seed=0):
        encoded = index_by_doc_id(
            encode_pieces(make_df(spark, input_rows), codec, seed=seed)
        )
        return {doc_id: row["piece_ids"] for doc_id, row in encoded.items()}

    baseline = encode_rows(rows)
    assert encode_rows(rows[:3:-1]).items() <= baseline.items()
    assert baseline[0] != baseline[3]
    assert encode_rows(rows, seed=1)[0] != baseline[0]


def test_repeated_words_are_sampled_independently(codec):
    (ids,) = codec._encode(
        pa.array([" ".join(["other"] * 200)]), pa.array([1])
    ).to_pylist()

    assert len(set(ids)) > 10


@pytest.mark.parametrize("section_bytes", [1, 7, 300])
def test_encoding_is_independent_of_section_size(codec, section_bytes):
    texts = pa.array(
        [
            *corpus.EDGE_CASE_TEXTS[:-1],
            make_text(1, 200),
            "東京タワー😀" * 40,
            "a" + " " * 50,
            "",
        ]
    )
    seeds = pa.array(range(len(texts)))
    chunked_codec = PieceCodec(corpus.tokenizer_file(PIECE_MODEL), 0.2, section_bytes)

    assert len(chunked_codec._sections(texts.fill_null(""))[0]) > len(texts)
    assert chunked_codec._encode(texts, seeds) == codec._encode(texts, seeds)


@pytest.mark.parametrize("separator", [" ", "。"])
def test_encoding_long_text_has_bounded_memory_overhead(codec, separator):
    texts = pa.array([make_text(1, 1_000_000).replace(" ", separator)])

    tracemalloc.start()
    ids = codec._encode(texts, pa.array([1]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak < ids.nbytes + 64 * 2**20
    assert codec._decode(ids) == texts.cast(pa.binary())


@pytest.mark.parametrize(("run_bytes", "block"), [(1, 1), (3, 7), (40, 100)])
def test_blockwise_encoding_matches_whole_run_encoding(
    codec, monkeypatch, run_bytes, block
):
    runs = [
        "",
        " " * 300,
        "=" * 200 + "ha" * 100,
        "so " + "о" * 150 + " 😀" + "-" * 99 + "7",
        None,
    ]
    texts = pa.array([*runs, *corpus.EDGE_CASE_TEXTS[:-2]])
    seeds = pa.array(range(14))
    expected = codec._encode(texts, seeds)
    assert not codec._sections(texts.fill_null(""))[2].any()

    monkeypatch.setattr(piece_sampling, "_LONG_RUN_BYTES", run_bytes)
    monkeypatch.setattr(piece_sampling, "_RUN_BLOCK", block)

    assert codec._sections(texts.fill_null(""))[2].sum() >= 4
    assert codec._encode(texts, seeds) == expected


def test_unsplittable_run_does_not_materialize_full_lattice(codec):
    texts = pa.array(["x" * 400_000])

    tracemalloc.start()
    ids = codec._encode(texts, pa.array([1]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak < 40 * texts.nbytes
    assert codec._decode(ids) == texts.cast(pa.binary())


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.none() | st.text(st.sampled_from(" \nthe▁é") | st.characters(codec="utf-8"))
    )
)
def test_encode_decode_round_trip_is_lossless(codec, texts):
    chunk = pa.array(["ahead", *texts, ""], pa.string())[1:]

    decoded = codec._decode(codec._encode(chunk, pa.array(range(len(chunk)))))

    assert decoded.cast(pa.string()).to_pylist() == [*texts, ""]


def test_preserves_invalid_key_rows_and_extra_columns(spark, codec):
    docs_df = make_df(spark, INVALID_KEY_ROWS)

    rows = records(
        decode_pieces(encode_pieces(docs_df, codec), codec, text_col="decoded")
    )

    assert [(row["doc_id"], row["decoded"]) for row in rows] == INVALID_KEY_ROWS
    assert rows[0] == rows[1] and rows[0]["a.b"] == "a.b"
    assert encode_pieces(make_df(spark, []), codec).count() == 0


def test_decoding_handles_special_and_invalid_ids(spark, codec):
    lead_byte_id = 3 + 0xC3
    input_rows = [([1, 2],), ([0, 99_999, None, -1],), ([lead_byte_id],), (None,)]

    rows = records(
        decode_pieces(spark.createDataFrame(input_rows, "piece_ids array<int>"), codec)
    )

    assert [row["text"] for row in rows] == ["", "�" * 4, "�", None]
