"""Bag-of-subwords toxicity classifier (Joulin et al., EACL 2017; Bojanowski et al., TACL 2017).

A text is represented by the mean embedding of its words' character n-grams and scored by a linear
softmax layer. The embeddings and the layer are trained jointly. A misspelt or inflected insult not
seen in training shares most of its n-grams with the known form, so it gets a similar score.

Only n-grams strongly associated with toxic texts get an embedding; all others stay at zero. A few
words determine toxicity, and without this feature selection the model would overfit to the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm import arrays
from gridtally.llm.text import (
    to_valid_utf8,
    code_points,
    split_normalized_words,
    make_text_udf,
    text_slices,
)
from gridtally.llm.training import select_binary_labels, bounded_sample
from gridtally.operators.skew import spread
from gridtally.storage.workspace import stage_to_parquet

NGRAM_SIZES = (3, 4, 5, 6)

# Zero vectors added to every mean, so one chance n-gram cannot dominate a very short text.
_PADDING = 200
# Minimum toxic-to-clean frequency ratio and G statistic for an n-gram to enter the vocabulary.
_MIN_RATIO, _MIN_EVIDENCE = 8, 20
# Cap on a word's count per text during feature selection, so one repetitive text cannot bias it.
_MAX_REPEATS = 3
# N-grams take over 100 bytes per character, so generate them in chunks to bound memory use.
_CHARACTERS_PER_STEP = 2**18
_LEARNING_RATE = 0.1
_MOMENTUM = 0.9
_SMOOTHING = 0.99
_WEIGHT_DECAY = 1e-8


class NgramBags(NamedTuple):
    """Sparse (COO) matrix of the relative frequency of each vocabulary n-gram in each text."""

    rows: np.ndarray
    ngrams: np.ndarray
    shares: np.ndarray
    n_rows: int


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of n-gram hashes, their embeddings, and the softmax output layer."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic.

        A null or empty text gets the same score as any text with no vocabulary n-grams.
        """
        return make_text_udf(self._score_texts, "double")(text)

    def probabilities(self, bags: NgramBags) -> np.ndarray:
        """Return the (clean, toxic) softmax probabilities for each text."""
        # Averaging commutes with the linear layer, so project first and average only two values.
        ngram_logits = (self.embeddings @ self.weights)[bags.ngrams]
        logits = (
            _sum_by_key(bags.rows, bags.shares[:, None] * ngram_logits, bags.n_rows)
            + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.probabilities(_build_bags(self.vocabulary, texts))[:, 1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows_per_class: int = 5000,
    dimensions: int = 16,
    epochs: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full texts of at most `max_rows_per_class` labelled rows of each class.

    Spark samples the rows by hash, counts their n-grams and builds their bags. Only the bags of
    selected n-grams are collected to the driver, and they are reweighted to the original class
    proportions. Labels other than 0 and 1, or with no matching document, are ignored, and
    (text, label) pairs are deduplicated. With no labelled rows, the model predicts every text clean.
    """
    labels = select_binary_labels(labels, id_col, label_col)
    class_sizes = {0: 0, 1: 0} | dict(labels.groupBy("label").count().collect())
    clean_sample, toxic_sample = (
        bounded_sample(
            labels.filter(F.col("label") == label), size, max_rows_per_class, seed
        )
        for label, size in class_sizes.items()
    )
    texts = docs.select(
        F.col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
    )
    sampled_texts = texts.join(
        F.broadcast(clean_sample.union(toxic_sample)), "id"
    ).drop("id")
    examples = stage_to_parquet(spread(sampled_texts.distinct(), "text"))

    vocabulary = _rank_toxic_ngrams(examples)
    bags, targets = _collect_bags(examples, vocabulary)
    class_weights = [max(size / max_rows_per_class, 1) for size in class_sizes.values()]
    model = ToxicityModel(
        vocabulary,
        embeddings=np.zeros((len(vocabulary), dimensions)),
        weights=np.random.default_rng(seed).normal(size=(dimensions, 2)),
        bias=np.zeros(2),
    )
    # Append one empty, clean example so the model defaults to clean when there is no training data.
    sample_weights = np.append(np.take(class_weights, targets), 1)
    _train(
        model,
        bags._replace(n_rows=bags.n_rows + 1),
        np.append(targets, 0),
        sample_weights,
        epochs,
    )
    return model


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, preserving all columns.

    The score depends only on the text, so duplicate rows get the same result, ids may be null,
    other columns may have any names, and empty input produces empty output.
    """
    return docs.filter(model.score(text_col) < threshold)


def _iter_ngrams(unique_words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the character n-grams of each `<word>` in chunks of (word indices, hashes)."""
    codepoints, lengths = code_points(
        pc.binary_join_element_wise("<", unique_words, ">", "")
    )
    char_to_word = arrays.row_indices(lengths)
    for start in range(0, len(codepoints) + 1, _CHARACTERS_PER_STEP):
        chunk = slice(start, start + _CHARACTERS_PER_STEP + max(NGRAM_SIZES))
        chunk_word_indices, char_hashes = char_to_word[chunk], arrays.mix64(
            codepoints[chunk].astype(np.uint64)
        )
        word_indices, hashes = [], []
        for size in NGRAM_SIZES:
            window_hashes = arrays.rolling_hashes(char_hashes, size)[
                :_CHARACTERS_PER_STEP
            ]
            start_word, end_word = (
                chunk_word_indices[shift:][: len(window_hashes)]
                for shift in (0, size - 1)
            )
            is_within_word = start_word == end_word
            word_indices.append(start_word[is_within_word])
            hashes.append(window_hashes[is_within_word])
        yield np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        words = split_normalized_words(examples["text"])
        row_word_keys, counts = np.unique(
            words.rows << 32 | words.codes, return_counts=True
        )
        counts_by_class = np.zeros((len(words.spellings), 2))
        labels = examples["label"].to_numpy()[row_word_keys >> 32]
        np.add.at(
            counts_by_class,
            (row_word_keys.astype(np.int32), labels),
            np.minimum(counts, _MAX_REPEATS),
        )
        for word_indices, hashes in _iter_ngrams(words.spellings):
            ngrams = pa.array(hashes).dictionary_encode()
            totals = _sum_by_key(
                ngrams.indices.to_numpy(),
                counts_by_class[word_indices],
                len(ngrams.dictionary),
            )
            yield pa.record_batch(
                [ngrams.dictionary, *totals.T], ["ngram", "clean", "toxic"]
            )


def _rank_toxic_ngrams(examples: DataFrame) -> np.ndarray:
    """Return the hashes of n-grams associated with toxic texts, by descending G statistic."""
    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    partial_counts = examples.mapInArrow(
        _count_ngrams, "ngram long, clean double, toxic double"
    )
    counts = stage_to_parquet(partial_counts.groupBy("ngram").agg(*sums))
    clean_total, toxic_total = ((total or 0) + 1 for total in counts.agg(*sums).first())
    toxic_prior = toxic_total / (clean_total + toxic_total)

    clean, toxic = F.col("clean"), F.col("toxic")
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.ln(observed / (clean + toxic) / prior)
        ).otherwise(0)
        for observed, prior in ((clean, 1 - toxic_prior), (toxic, toxic_prior))
    )
    ratio = (toxic / toxic_prior + 2) / (clean / (1 - toxic_prior) + 2)
    toxic_ngrams = counts.filter((ratio >= _MIN_RATIO) & (g_statistic >= _MIN_EVIDENCE))
    scores = toxic_ngrams.select("ngram", g_statistic.alias("evidence")).toArrow()
    return scores.sort_by([("evidence", "descending"), ("ngram", "ascending")])[
        "ngram"
    ].to_numpy()


def _lookup_ngrams(
    vocabulary: np.ndarray, unique_words: pa.Array
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the vocabulary indices of each word's known n-grams, and its total n-gram count."""
    n_ngrams = np.zeros(len(unique_words), np.int64)
    matches = []
    for word_indices, hashes in _iter_ngrams(unique_words):
        n_ngrams += np.bincount(word_indices, minlength=len(unique_words))
        vocab_indices = (
            pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        matches.append(
            np.stack(
                [word_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]]
            )
        )
    word_indices, vocab_indices = np.hstack(matches)
    n_matches = np.bincount(word_indices, minlength=len(unique_words))
    return (
        arrays.to_list_array(vocab_indices[np.argsort(word_indices)], n_matches),
        n_ngrams,
    )


def _build_bags(vocabulary: np.ndarray, texts: pa.Array) -> NgramBags:
    words = split_normalized_words(texts)
    known_ngrams, n_ngrams_per_word = _lookup_ngrams(vocabulary, words.spellings)
    n_ngrams = words.total(n_ngrams_per_word) + _PADDING

    has_known_ngram = arrays.list_sizes(known_ngrams)[words.codes] > 0
    row_word_keys, word_counts = np.unique(
        (words.rows << 32 | words.codes)[has_known_ngram], return_counts=True
    )
    ngrams = known_ngrams.take(row_word_keys.astype(np.int32))
    row_word_indices = arrays.row_indices(arrays.list_sizes(ngrams))
    rows = row_word_keys[row_word_indices] >> 32
    row_ngram_keys, inverse = np.unique(
        rows << 32 | ngrams.flatten().to_numpy(), return_inverse=True
    )
    frequencies = (
        np.bincount(inverse, word_counts[row_word_indices])
        / n_ngrams[row_ngram_keys >> 32]
    )
    return NgramBags(
        row_ngram_keys >> 32, row_ngram_keys.astype(np.int32), frequencies, len(texts)
    )


def _build_bag_array(vocabulary: np.ndarray, texts: pa.Array) -> pa.Array:
    bags = _build_bags(vocabulary, texts)
    entries = arrays.to_struct_array(ngram=bags.ngrams, share=bags.shares)
    return arrays.to_list_array(entries, np.bincount(bags.rows, minlength=bags.n_rows))


def _collect_bags(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[NgramBags, np.ndarray]:
    """Collect the bags and their labels in an order that is independent of partitioning."""
    bag_udf = make_text_udf(
        partial(_build_bag_array, vocabulary), "array<struct<ngram:int,share:double>>"
    )
    bags_df = examples.select(
        "label", bag_udf("text").alias("bag"), F.xxhash64("text").alias("order")
    )
    table = bags_df.toArrow().sort_by([("order", "ascending"), ("label", "ascending")])
    bag_array = table["bag"].combine_chunks()
    ngrams, frequencies = (field.to_numpy() for field in bag_array.flatten().flatten())
    bags = NgramBags(
        arrays.row_indices(arrays.list_sizes(bag_array)),
        ngrams,
        frequencies,
        len(bag_array),
    )
    return bags, table["label"].to_numpy()


def _train(
    model: ToxicityModel,
    bags: NgramBags,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    epochs: int,
) -> None:
    """Minimise the weighted cross-entropy with Adam, updating all model parameters in place."""
    parameters = model.embeddings, model.weights, model.bias
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    one_hot = np.eye(2)[targets]
    sample_weights = sample_weights[:, None] / sample_weights.sum()
    for step in range(1, epochs + 1):
        errors = (model.probabilities(bags) - one_hot) * sample_weights
        entry_errors = bags.shares[:, None] * errors[bags.rows]
        ngram_errors = _sum_by_key(bags.ngrams, entry_errors, len(model.vocabulary))
        gradients = (
            ngram_errors @ model.weights.T + _WEIGHT_DECAY * model.embeddings,
            model.embeddings.T @ ngram_errors + _WEIGHT_DECAY * model.weights,
            errors.sum(axis=0),
        )
        step_size = (
            _LEARNING_RATE * np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        )
        for param, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    """Sum the rows of a matrix by key."""
    sums = [np.bincount(keys, column, n_keys) for column in values.T]
    return np.column_stack(sums).astype(float)
