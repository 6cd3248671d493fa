"""Detect verbatim or edited benchmark items in a training corpus using seed-and-extend alignment.

1. The first pass computes the corpus frequency of each benchmark word. An item's n-grams that
   consist of rare words become its seeds. Rarity is based on word frequency rather than n-gram
   frequency, so an item that leaked into many documents still keeps its seeds.
2. The second pass finds candidate seeds with a fixed-size Bloom filter and extracts the surrounding
   passages. Only these passages are shuffled, and they are joined to items on the seed. Items are
   bucketed into length classes so that long items do not widen the passages for short ones.
3. Smith-Waterman alignment scores each pair, allowing word substitutions, insertions and deletions.
   Passages shared by many documents are deduplicated, so each is shuffled and aligned only once.

Word matching ignores case and punctuation. The benchmark is joined rather than collected, so it can
be of any size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm import arrays
from gridtally.llm.alignment import MATCH, align
from gridtally.llm.text import (
    to_valid_utf8,
    map_chunks,
    split_normalized_words,
    make_text_udf,
)
from gridtally.operators.skew import join_aggregate, prepare_lookup
from gridtally.storage.workspace import stage_to_parquet

# This fraction of an item's n-grams, rarest first, are seeds regardless of the rarity threshold.
_MIN_SEED_FRACTION = 0.25
# A Bloom filter has 2**20 64-bit cells (8 MiB). A hash sets one bit per 6-bit field at these offsets.
_CELL_BITS, _BIT_FIELDS = 20, (0, 6, 12, 18)
_CELL_SHIFT = 64 - _CELL_BITS
# Maximum word count of items in the first length class. The limit doubles for each later class.
_FIRST_CLASS_WORDS = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    seed_words: int = 3,
    min_seed_bits: float = 24,
    min_similarity: float = 0.5,
    min_words: int = 8,
    sure_words: int = 13,
) -> DataFrame:
    """Return the best alignment for each matching (document, benchmark item) pair.

    The output columns are the document id, `item_id`, `score`, `similarity` (the score as a
    fraction of a verbatim copy's), and the `word_start` and `word_end` offsets in the document.
    Ties go to the earliest position. A match needs a similarity of at least `min_similarity` and a
    score equivalent to `min_words` verbatim words, or to the whole item if it is shorter. A score
    equivalent to `sure_words` verbatim words is always a match.

    A seed is an n-gram of `seed_words` words whose probability of co-occurring by chance is at most
    2 ** -`min_seed_bits`, or too low to expect one occurrence in the corpus. Texts and items that
    are null or shorter than a seed never match. Rows with the same id, including a null id, are
    treated as one document or item. Texts are never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
    )
    items = _read_items(benchmark, item_id_col, item_text_col, seed_words)
    seeds = stage_to_parquet(
        _select_rare_seeds(items, _count_words(texts, items), seed_words, min_seed_bits)
    )

    # An alignment with a positive score is always shorter than three times the item length.
    reaches = dict(
        items.groupBy("length_class").agg(3 * F.max(F.size("item_words"))).collect()
    )
    candidates = _find_candidate_passages(
        texts, _build_bloom_filter(seeds.select("seed")), seed_words, reaches
    )
    passages = candidates.select("passage", "words").distinct()
    seed_hits = candidates.select(
        "passage", F.explode("seeds").alias("seed")
    ).distinct()
    pairs = seed_hits.join(seeds, "seed").select("passage", "item").distinct()
    alignments = _aligned(pairs.join(items, "item").join(passages, "passage"))

    verbatim_score = MATCH * F.col("item_size")
    min_score = F.greatest(min_similarity * verbatim_score, F.lit(MATCH * min_words))
    matches = alignments.filter(
        F.col("score") >= F.least(min_score, verbatim_score, F.lit(MATCH * sure_words))
    )
    match_struct = F.struct(
        (-F.col("score")).alias("rank"),
        (F.col("first_word") + F.col("start")).alias("word_start"),
        (F.col("first_word") + F.col("end")).alias("word_end"),
        "score",
        (F.col("score") / verbatim_score).alias("similarity"),
    )
    doc_matches = join_aggregate(
        candidates.select("id", "first_word", "passage"), matches, ["passage"]
    )
    best_matches = doc_matches.groupBy("id", "item_id").agg(
        F.min(match_struct).alias("best")
    )
    fields = (
        f"best.{name}" for name in ("score", "similarity", "word_start", "word_end")
    )
    return best_matches.select(F.col("id").alias(id_col), "item_id", *fields)


def flag_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return each row's id, `contaminated` flag, matched `item_ids` and maximum `similarity`."""
    matches_by_doc = matches.groupBy(F.col(id_col).alias("found_in")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    doc_ids = docs.select(F.col(id_col).alias("id"))
    return doc_ids.join(matches_by_doc, F.expr("id <=> found_in"), "left").select(
        F.col("id").alias(id_col),
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id appears in `matches`, preserving all columns."""
    matched_ids = prepare_lookup(
        matches.select(F.col(id_col).alias("found_in")).distinct()
    )
    return docs.join(
        matched_ids, docs[id_col].eqNullSafe(matched_ids["found_in"]), "left_anti"
    )


def _read_items(
    benchmark: DataFrame, id_col: str, text_col: str, seed_words: int
) -> DataFrame:
    """Return each item's key, length class, and the word and n-gram hashes at each position."""

    def hash_words_and_ngrams(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        ngrams = arrays.rolling_hashes(np.pad(hashes, (0, seed_words - 1)), seed_words)
        pairs = arrays.to_struct_array(
            word=hashes.view(np.int64), ngram=ngrams.view(np.int64)
        )
        return arrays.to_list_array(pairs, words.counts)

    position_hashes = make_text_udf(
        hash_words_and_ngrams, "array<struct<word:long,ngram:long>>"
    )(text_col)
    items = benchmark.select(
        F.col(id_col).alias("item_id"), position_hashes.alias("places")
    ).distinct()
    length_class = F.ceil(F.log2(F.size("places") / _FIRST_CLASS_WORDS))
    return stage_to_parquet(
        items.filter(F.size("places") >= seed_words).select(
            F.xxhash64("item_id", "places").alias("item"),
            "item_id",
            F.greatest(length_class, F.lit(0)).alias("length_class"),
            F.col("places.word").alias("item_words"),
            "places",
        )
    )


def _count_words(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count corpus occurrences of each benchmark word. The row with a null `word` holds the total."""
    word_filter = _build_bloom_filter(items.select(F.explode("item_words")))

    def count_chunk_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_normalized_words(chunk["text"])
        hashes = words.spelling_hashes()
        hits = _may_hold(word_filter.value, hashes)
        keys = pa.concat_arrays(
            [pa.array(hashes[hits].view(np.int64)), pa.nulls(1, pa.int64())]
        )
        counts = np.append(np.bincount(words.codes)[hits], len(words.codes))
        return pa.record_batch({"word": keys, "n": counts})

    counts = map_chunks(texts.select("text"), count_chunk_words, "word long, n long")
    return stage_to_parquet(counts.groupBy("word").agg(F.sum("n").alias("n")))


def _select_rare_seeds(
    items: DataFrame, counts: DataFrame, seed_words: int, min_bits: float
) -> DataFrame:
    """Return (`seed`, `item`) pairs. N-grams shared by many items (e.g. templates) must be rarer.

    A seed is the n-gram hash, salted so that each length class maps to a different filter cell.
    """
    n_words = (counts.agg(F.max("n")).first()[0] or 0) + 1
    positions = items.selectExpr(
        "item", "length_class", "size(places) AS size", "posexplode(places)"
    )
    words = positions.select("*", "col.*").join(counts, "word", "left")
    word_surprisal = F.log2(n_words / (F.coalesce("n", F.lit(0)) + 1))
    ngram_window = (
        Window.partitionBy("item").orderBy("pos").rowsBetween(0, seed_words - 1)
    )
    ngrams = (
        words.withColumn("bits", F.sum(word_surprisal).over(ngram_window))
        .filter(F.col("pos") + seed_words <= F.col("size"))
        .select("item", "length_class", "ngram", "bits")
        .distinct()
    )
    items_per_ngram = ngrams.groupBy("ngram").agg(F.count("*").alias("n_items"))
    adjusted_bits = F.col("bits") - F.log2("n_items")
    rank = F.percent_rank().over(
        Window.partitionBy("item").orderBy(adjusted_bits.desc())
    )
    is_seed = (adjusted_bits >= min(min_bits, float(np.log2(n_words)))) | (
        rank <= _MIN_SEED_FRACTION
    )
    flagged_ngrams = join_aggregate(ngrams, items_per_ngram, ["ngram"]).withColumn(
        "is_seed", is_seed
    )
    seed = F.col("ngram").bitwiseXOR(F.shiftleft("length_class", _CELL_SHIFT))
    return flagged_ngrams.filter("is_seed").select(seed.alias("seed"), "item")


def _find_candidate_passages(
    texts: DataFrame, seeds: Broadcast, seed_words: int, reaches: dict[int, int]
) -> DataFrame:
    """Return candidate passages as (`id`, `first_word`, `words`, `seeds`) plus a `passage` hash key."""
    schema = f"id {texts.dtypes[0][1]}, first_word long, words array<long>, seeds array<long>"
    passages = map_chunks(
        texts, partial(_extract_passages, seeds, seed_words, reaches), schema
    )
    return stage_to_parquet(
        passages.withColumn("passage", F.xxhash64("words", "seeds"))
    )


def _extract_passages(
    seeds: Broadcast, seed_words: int, reaches: dict[int, int], chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Group seed hits into windows per length class and extract the passage around each group.

    `reaches` maps each length class to a word count, used as both window size and context margin.
    """
    words = split_normalized_words(chunk["text"])
    hashes = words.hashes()
    text_offsets = arrays.offsets_of(words.counts)
    class_salts = np.array(list(reaches), np.uint64) << np.uint64(_CELL_SHIFT)
    candidates = class_salts[:, None] ^ arrays.rolling_hashes(hashes, seed_words)
    classes, hits = np.divmod(
        _may_hold(seeds.value, candidates.ravel()), candidates.shape[1]
    )
    is_within_doc = words.rows[hits] == words.rows[hits + seed_words - 1]
    classes = classes[is_within_doc]
    hits = hits[is_within_doc]
    positions = hits - text_offsets[words.rows[hits]]
    margins = np.array(list(reaches.values()), np.int64)[classes]

    group_starts = np.flatnonzero(
        arrays.is_run_start(classes, words.rows[hits], positions // margins)
    )
    n_hits = np.diff(group_starts, append=len(hits))
    rows = words.rows[hits[group_starts]]
    margins = margins[group_starts]
    starts = np.maximum(positions[group_starts] - margins, 0)
    sizes = (
        np.minimum(positions[group_starts + n_hits - 1] + margins, words.counts[rows])
        - starts
    )
    passage_words = hashes[arrays.concat_ranges(text_offsets[rows] + starts, sizes)]
    return pa.record_batch(
        {
            "id": chunk["id"].take(rows),
            "first_word": starts,
            "words": arrays.to_list_array(passage_words.view(np.int64), sizes),
            "seeds": arrays.to_list_array(
                candidates[classes, hits].view(np.int64), n_hits
            ),
        }
    )


def _aligned(pairs: DataFrame) -> DataFrame:
    pairs = pairs.withColumn("item_size", F.size("item_words"))
    pairs = pairs.select("passage", "item_id", "item_size", "item_words", "words")
    schema = (
        pairs.schema[:3].add("score", "long").add("start", "long").add("end", "long")
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("item_words", "words")
            )
            alignments = np.array(list(map(align, *sequences)), np.int64).reshape(-1, 3)
            yield pa.record_batch([*batch.columns[:3], *alignments.T], schema.names)

    return pairs.mapInArrow(align_batches, schema)


def _build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of hashes.

    The filter size is fixed, so more hashes only increase the false positive rate.
    """
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))" for offset in _BIT_FIELDS
    )
    cell_index = F.shiftrightunsigned("hash", _CELL_SHIFT).alias("cell")
    cell_masks = (
        hashes.toDF("hash")
        .groupBy(cell_index)
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(2**_CELL_BITS, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _may_hold(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    cell_masks = cells[(hashes >> np.uint64(_CELL_SHIFT)).view(np.int64)]
    hits = np.flatnonzero(cell_masks)
    for offset in _BIT_FIELDS:
        bit_positions = (hashes[hits] >> np.uint64(offset)) & np.uint64(63)
        hits = hits[(cell_masks[hits] >> bit_positions) % 2 == 1]
    return hits
