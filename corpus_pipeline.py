"""Five-stage `gridtally.llm` pipeline that turns raw documents into tokenized training data.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last preserves its input columns, whatever
their names. Null and empty texts pass through all stages, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.decontamination import drop_contaminated, find_contamination
from gridtally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from gridtally.llm.queries import (
    encode_and_verify_pieces,
    read_table,
    train_toxicity_model,
)
from gridtally.llm.secret_scan import redact_secrets
from gridtally.llm.toxicity import drop_toxic
from gridtally.storage.workspace import stage_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group and deduplicate repeated rows."""
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust `n_chars`, if present, by the change in length. Keeps all rows."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding `piece_ids`, `n_pieces` and a `lossless` round-trip flag."""
    return encode_and_verify_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", blank_secrets),
    ("sentencepiece", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs
