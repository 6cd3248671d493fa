"""Small test corpora. All texts, insults and credentials here are synthetic."""

import os
import random
import re
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id size score label kept shard slot part order record file hub component item words "
    "messages perspective listed found_in secrets piece_ids features salt a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]


def make_text(seed: int, n_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "two words",
    "no break em\x1fsep\x85next \x00 nul",
    "ÉCOLE école İ ß ﬁ é ▁mark ▁▁ 😀𝄞 東京タワー <s> <|endoftext|> it's",
    "a b c d e\na b c d e\n\n \na b c d e\r\n a b c d e",
    "x" * 3000,
    make_text(9999, 170_000),
]
# IDs are unsorted and include a negative and a very large value.
EDGE_CASE_ROWS = [
    *zip([5, 3, 9, -4, 2**62, 7, 1, 0, 8, 6, 2], EDGE_CASE_TEXTS, strict=True)
]
# A duplicate row, two different texts with the same ID, and a row with a null ID.
INVALID_KEY_ROWS = [
    *[(20, make_text(20))] * 2,
    (21, make_text(21)),
    (21, make_text(22)),
    (None, make_text(23)),
]


def table(rows: list[tuple], table_name: str = "documents") -> pa.Table:
    """Build an Arrow table from the rows, adding a string column for each conflicting name."""
    schema = SCHEMAS[table_name]
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for column in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            column, pa.array([column] * len(rows), pa.string())
        )
    return arrow_table


def make_df(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(rows, table_name)).coalesce(3)


def write_corpus(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables as Parquet, using an empty table for any not provided."""
    for name in SCHEMAS:
        pq.write_table(
            table(rows_by_table.get(name, []), name), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in records(df)}


def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def sample_rows(table_name: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir()}/{table_name}.parquet", columns=SCHEMAS[table_name].names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def tokenizer_file(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
