"""Encode text with a `tokenizers` file, caching the token ids of each word where possible."""

import os
import pickle
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridtally.llm import arrays
from gridtally.llm.text import split_words

_PROBE_TEXT = " It's 42 words,  isn't\tit?\r\n\nÉté \N{COMBINING ACUTE ACCENT} a\x0bb\x0c(c) of the "
_TEXTS_PER_CALL = 256


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    A probe text checks whether the tokenizer drops whitespace and encodes each word independently.
    If so, a text's token ids are the concatenated ids of its words, which are cached in up to
    `memo_bytes` of memory. Caching makes encoding several times faster with identical output.
    """

    def __init__(self, tokenizer_path: str, memo_bytes: int = 48 * 2**20) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        full_text_ids, *ids_per_word = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
        )
        self.goes_by_word = full_text_ids == list(chain.from_iterable(ids_per_word))
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder for reuse across tasks, since it is as large as its tokenizer file."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text (zero for null)."""
        if not self.goes_by_word:
            token_ids = self._ask_tokenizer(texts.fill_null(""))
            return token_ids.flatten().to_numpy(), arrays.list_sizes(token_ids)
        words = split_words(texts)
        ids_per_word = self._look_up(words.spellings)
        token_counts = words.total(arrays.list_sizes(ids_per_word)).astype(np.int64)
        return ids_per_word.take(words.codes).flatten().to_numpy(), token_counts

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. The cache is probed against the input, the smaller side."""
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        words = pa.concat_arrays([self._words, unique_words.take(misses)])
        word_ids = pa.concat_arrays(
            [self._word_ids, self._ask_tokenizer(unique_words.take(misses))]
        )
        # Frequent words tend to be cached early, so evict the newest quarter when the cache is full.
        is_full = words.nbytes + word_ids.nbytes > self._memo_bytes
        n_retained = len(self._words) * 3 // 4 if is_full else len(words)
        self._words, self._word_ids = words[:n_retained], word_ids[:n_retained]
        return word_ids.take(cache_indices)

    def _ask_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        # Each task gets one core; Spark handles parallelism across the others.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_ids, token_counts = [], []
        for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                token_ids += encoding.ids
                token_counts.append(len(encoding))
        return arrays.to_list_array(
            pa.array(token_ids, pa.int32()), np.array(token_counts, np.int64)
        )


class _PickleByValue:
    """Pickles an object by value, like a task closure, so it loads without this package installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
