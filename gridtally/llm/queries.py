"""Queries that run each operator with its production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `conversations` (conv_id, turn, role, text). Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.decontamination import find_contamination, flag_contaminated
from gridtally.llm.near_duplicates import find_near_duplicate_groups
from gridtally.llm.perspectives import rotate_perspectives
from gridtally.llm.piece_sampling import PieceCodec
from gridtally.llm.quality_classifier import score_quality
from gridtally.llm.quality_rules import apply_quality_rules
from gridtally.llm.secret_scan import SECRET_PATTERNS, SecretScanner, find_secrets
from gridtally.llm.sharding import ShardStore
from gridtally.llm.token_files import TokenFiles
from gridtally.llm.toxicity import ToxicityModel, fit_toxicity_model
from gridtally.llm.training import in_fold
from gridtally.storage.filesystem import literal_pattern
from gridtally.storage.workspace import run_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
N_SHARDS = 40

# Folds held out from training, as (fold, number of folds).
TOXICITY_TEST_FOLD = 0, 5
QUALITY_TEST_FOLD = 1, 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the four input tables from `data_dir`."""
    return spark.read.parquet(f"{literal_pattern(data_dir)}/{name}.parquet")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and flag whether it decodes to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_verify_pieces(docs, tokenizer_dir).drop("text")


def encode_and_verify_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add or replace the `piece_ids`, `n_pieces` and `lossless` columns."""
    codec = PieceCodec(_resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL))
    return docs.withColumn("piece_ids", codec.round_trip("text", "doc_id")).withColumns(
        {
            "piece_ids": F.col("piece_ids.piece_ids"),
            "n_pieces": F.coalesce(F.array_size("piece_ids.piece_ids"), F.lit(0)).cast(
                "long"
            ),
            "lossless": F.col("piece_ids.lossless"),
        }
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, who becomes the assistant to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or edited, and which."""
    docs = read_table(spark, data_dir, "documents")
    matches_df = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, matches_df)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return apply_quality_rules(docs, labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the test fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(
        docs, labels.filter(~in_fold("doc_id", *TOXICITY_TEST_FOLD))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the test fold."""
    score = train_toxicity_model(spark, data_dir).score("text")
    scores_df = read_table(spark, data_dir, "documents").select(
        "doc_id", score.alias("score")
    )
    return _select_predictions(scores_df, TOXICITY_TEST_FOLD)


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 40 shards of nearly equal byte size and list the written records.

    `slot` is a document's position in its shard. Reusing an `output_dir` rebalances its stored
    slot map. `grown_shard` is null because assignment depends on byte sizes, so a document's shard
    for a different shard count is not known in advance.
    """
    store = ShardStore(spark, output_dir or run_folder(spark, "shards"))
    slot_map = store.write(read_table(spark, data_dir, "documents"), N_SHARDS)
    text = F.coalesce(F.col("record.text").cast("string"), F.lit(""))
    return store.read().select(
        "record.doc_id",
        "size",
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a hash of those spans, and all spans.

    The span of an assignment runs from its keyword to the end of its value.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    secrets_df = find_secrets(docs, SecretScanner(whole_matches=True))
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return secrets_df.select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_secrets_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to bit-packed files, then read them back and checksum each document."""
    token_files = TokenFiles(spark, output_dir or run_folder(spark, "tokens"))
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER)
    token_files.write(
        read_table(spark, data_dir, "documents"), tokenizer_path, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return token_files.read(as_bytes=True).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it is in the test fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores_df = score_quality(
        docs, labels.filter(~in_fold("doc_id", *QUALITY_TEST_FOLD))
    )
    return _select_predictions(scores_df, QUALITY_TEST_FOLD)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _select_predictions(scores_df: DataFrame, test_fold: tuple[int, int]) -> DataFrame:
    held_out = in_fold("doc_id", *test_fold).alias("held_out")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out, "score", predicted)


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
