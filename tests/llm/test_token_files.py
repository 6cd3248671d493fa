import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gridtally.llm.bit_packing import bits_for, pack, unpack
from gridtally.llm.queries import WORD_TOKENIZER, packed_tokens
from gridtally.llm.token_files import TokenFiles
from gridtally.llm.tokenizing import TextEncoder
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    index_by_doc_id,
    make_df,
    records,
    tokenizer_file,
)
from tests.support import settings_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(texts, name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.data(), st.integers(1, 32))
def test_pack_matches_little_endian_integer_and_slices_round_trip(data, bits):
    values = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=30))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    expected_int = sum(value << bits * index for index, value in enumerate(values))

    packed = pack(np.array(values, np.int64), bits)

    assert packed == expected_int.to_bytes((bits * len(values) + 7) // 8, "little")
    assert unpack(packed, bits, start, stop).tolist() == values[start:stop]


def test_bit_widths_are_minimal_and_pack_rejects_overflow():
    assert list(map(bits_for, (1, 2, 3, 32_768, 32_769, 49_408))) == [
        1,
        1,
        2,
        15,
        16,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_small_cache_does_not_change_token_ids(name, by_word):
    encoder = TextEncoder(tokenizer_file(name), memo_bytes=5000)
    texts = [
        *corpus.EDGE_CASE_TEXTS[:-1],
        *(text for _, text in corpus.sample_rows()[:40]),
    ]

    actual = [
        encoder.encode(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]

    assert encoder.goes_by_word == by_word and actual == reference_token_ids(
        texts, name
    )


def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((2000 - doc_id, text) for doc_id, text in corpus.sample_rows()[:300]),
    ]
    folder = corpus.write_corpus(tmp_path, documents=rows)
    doc_ids, texts = zip(*sorted(rows), strict=True)

    with settings_of(spark, NO_COALESCE_CONF):
        actual = index_by_doc_id(packed_tokens(spark, folder, f"{folder}/out[1]"))

    token_stream = []
    for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        checksum = zlib.crc32(np.array([*token_ids, 1], "<u4"))
        assert tuple(actual.pop(doc_id).values()) == (
            doc_id,
            len(token_stream),
            len(token_ids) + 1,
            checksum,
        )
        token_stream += [*token_ids, 1]
    assert not actual and pq.read_table(f"{folder}/out[1]/parts").num_rows > 3
    files = TokenFiles(spark, f"{folder}/out[1]")
    assert (
        files.window(len(token_stream) - 90_001, len(token_stream) + 5).tolist()
        == token_stream[-90_001:]
    )
    assert sorted(index_by_doc_id(files.read(ids_between=(3, 7)))) == [3, 5, 6, 7]


def test_small_vocabulary_uses_minimal_bit_width(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "a": 1, "b": 2, "c": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    files = TokenFiles(spark, tmp_path / "out")

    files.write(
        make_df(spark, [(1, "a b c x " * 10)]), tmp_path / "tiny.json", end_id=4
    )

    assert records(files.read())[0]["token_ids"] == [1, 2, 3, 0] * 10 + [4]
    (packed,) = pq.read_table(tmp_path / "out/blocks")["packed"].to_pylist()
    assert files.manifest["bits"] == 3 and len(packed) == 16


@pytest.mark.parametrize("rows", [[], INVALID_KEY_ROWS], ids=["empty", "unkeyed"])
def test_writes_all_rows_including_null_and_duplicate_doc_ids(spark, tmp_path, rows):
    files = TokenFiles(spark, tmp_path)

    files.write(
        make_df(spark, rows), tokenizer_file(WORD_TOKENIZER), end_id=1, block_tokens=200
    )

    actual = sorted(records(files.read()), key=lambda row: row["start"])
    assert [row["doc_id"] for row in actual] == ([None, 20, 20, 21, 21] if rows else [])
    expected = reference_token_ids(text for _, text in rows)
    assert sorted(row["token_ids"][:-1] for row in actual) == sorted(expected)
