"""Store a corpus as one stream of token ids, bit-packed to the minimum width for the vocabulary.

    <target>/blocks/        Parquet, one row per block of whole documents: its `part`, its `offset`
                            and `end` in that part, its `doc_ids`, their `doc_offsets` in the block,
                            and the `packed` token ids (see `bit_packing`)
    <target>/parts/         Parquet, one row per part: its start and end offsets in the stream
    <target>/manifest.json  written last: `bits`, `end_id`, `n_tokens` and the document id type

Offsets are in tokens. Parquet is only the container: Spark's writer commits each part exactly once
on any file system, and column statistics let readers skip blocks they do not need.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm import arrays
from gridtally.llm.bit_packing import bits_for, pack, unpack
from gridtally.llm.text import CHUNK_BYTES, to_valid_utf8, text_slices
from gridtally.llm.tokenizing import TextEncoder
from gridtally.storage.filesystem import Folder

_MANIFEST_FILENAME = "manifest.json"
_PARTS_SCHEMA = "part int, part_start long, part_end long"
_BLOCKS_SCHEMA = (
    "part int, offset long, end long, first_id {id}, last_id {id}, doc_ids array<{id}>, "
    "doc_offsets array<long>, packed binary"
)
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 2**20,
}
# Each lookup scans the encoder's whole word cache, so use larger chunks to amortise the cost.
_ENCODE_CHUNK_BYTES = 4 * CHUNK_BYTES


class TokenFiles:
    """Reader and writer for a directory that stores one tokenised corpus."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_tokens: int = 2**15,
    ) -> None:
        """Tokenise each text, append `end_id`, and write the corpus in ascending document id order.

        Texts are range-partitioned by id in one shuffle, and each partition becomes a part. Texts
        are never truncated; a null or empty text yields only `end_id`. Null ids sort first. Rows
        with duplicate ids are all written, ordered by text hash. Other columns are ignored.
        Empty input produces an empty corpus. The directory must not already contain a corpus.
        """
        encoder = TextEncoder(tokenizer_path)
        bit_width = bits_for(max(encoder.n_ids, end_id + 1))
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        id_type = texts.dtypes[0][1]
        # Salt with the input partition id so a heavily duplicated row can span several partitions.
        tiebreakers = {"content": F.xxhash64("text"), "salt": F.spark_partition_id()}
        sorted_texts = texts.withColumns(tiebreakers).orderBy("id", *tiebreakers)
        broadcast_encoder = encoder.broadcast(self._spark)
        blocks = sorted_texts.select(
            "id", to_valid_utf8("text").alias("text")
        ).mapInArrow(
            lambda batches: _pack_part(
                batches, broadcast_encoder, end_id, bit_width, block_tokens
            ),
            _BLOCKS_SCHEMA.format(id=id_type),
        )
        blocks.write.options(**_PARQUET_OPTIONS).parquet(self._folder.child("blocks"))

        # The job above writes one part per task, so this result is small enough to collect.
        part_sizes = (
            self._blocks(id_type)
            .groupBy("part")
            .agg(F.max("end").alias("size"))
            .toArrow()
        )
        part_sizes = part_sizes.sort_by("part")
        offsets = arrays.offsets_of(part_sizes["size"].to_numpy())
        parts = pa.table(
            {
                "part": part_sizes["part"],
                "part_start": offsets[:-1],
                "part_end": offsets[1:],
            }
        )
        self._spark.createDataFrame(parts).coalesce(1).write.parquet(
            self._folder.child("parts")
        )
        manifest = {
            "bits": bit_width,
            "end_id": end_id,
            "n_tokens": int(offsets[-1]),
            "id_type": id_type,
        }
        self._folder.write_json(_MANIFEST_FILENAME, manifest)

    @property
    def manifest(self) -> dict:
        """The corpus metadata recorded by a completed write."""
        return self._folder.read_json(_MANIFEST_FILENAME)

    def read(
        self, ids_between: tuple | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `token_ids`.

        `ids_between` is an inclusive range of document ids; blocks outside it are skipped.
        Token ids are an array, or little-endian uint32 bytes if `as_bytes` is set.
        """
        manifest = self.manifest
        bit_width = manifest["bits"]
        id_type = manifest["id_type"]
        blocks = self._blocks(id_type).join(F.broadcast(self._parts()), "part")
        if ids_between:
            min_id, max_id = ids_between
            within_upper_bound = F.col("first_id").isNull() | (
                F.col("first_id") <= max_id
            )
            blocks = blocks.filter(within_upper_bound & (F.col("last_id") >= min_id))
        blocks = blocks.selectExpr(
            "part_start + offset", "doc_ids", "doc_offsets", "packed"
        )
        token_ids_type = "binary" if as_bytes else "array<int>"
        documents = blocks.mapInArrow(
            lambda batches: _unpack_documents(batches, bit_width, as_bytes),
            f"doc_id {id_type}, start long, n_tokens long, token_ids {token_ids_type}",
        )
        return (
            documents.filter(F.col("doc_id").between(*ids_between))
            if ids_between
            else documents
        )

    def window(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at stream offsets [`start`, `stop`), e.g. for one training sequence.

        Only overlapping blocks are read. The window is truncated at the end of the stream.
        """
        manifest = self.manifest
        parts = self._parts().filter(
            (F.col("part_end") > start) & (F.col("part_start") < stop)
        )
        chunks = [np.zeros(0, np.uint32)]
        for part, part_start, _ in sorted(parts.collect()):
            local_start = start - part_start
            local_stop = stop - part_start
            overlaps = (
                (F.col("part") == part)
                & (F.col("end") > local_start)
                & (F.col("offset") < local_stop)
            )
            blocks = self._blocks(manifest["id_type"]).filter(overlaps)
            for offset, end, packed in sorted(
                blocks.select("offset", "end", "packed").collect()
            ):
                bounds = (
                    max(local_start, offset) - offset,
                    min(local_stop, end) - offset,
                )
                chunks.append(unpack(packed, manifest["bits"], *bounds))
        return np.concatenate(chunks)

    def _blocks(self, id_type: str) -> DataFrame:
        reader = self._spark.read.schema(_BLOCKS_SCHEMA.format(id=id_type))
        return reader.parquet(self._folder.pattern("blocks"))

    def _parts(self) -> DataFrame:
        return self._spark.read.schema(_PARTS_SCHEMA).parquet(
            self._folder.pattern("parts")
        )


def _pack_part(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    bit_width: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for batch in batches:
        for row_slice in text_slices(batch["text"], _ENCODE_CHUNK_BYTES):
            doc_ids = batch["id"][row_slice]
            token_ids, token_counts = encoder.value.encode(batch["text"][row_slice])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            doc_starts = arrays.offsets_of(token_counts + 1)
            first_rows = np.flatnonzero(
                arrays.is_run_start(doc_starts[:-1] // block_tokens)
            )
            n_docs = np.diff(first_rows, append=len(token_counts))
            bounds = np.append(doc_starts[first_rows], doc_starts[-1])
            # The last entry in each block's offset list is the block size.
            doc_offsets = doc_starts[
                arrays.concat_ranges(first_rows, n_docs + 1)
            ] - np.repeat(bounds[:-1], n_docs + 1)
            yield pa.record_batch(
                {
                    "part": np.full(len(first_rows), partition_id, np.int32),
                    "offset": offset + bounds[:-1],
                    "end": offset + bounds[1:],
                    "first_id": doc_ids.take(first_rows),
                    "last_id": doc_ids.take(first_rows + n_docs - 1),
                    "doc_ids": arrays.to_list_array(doc_ids, n_docs),
                    "doc_offsets": arrays.to_list_array(doc_offsets, n_docs + 1),
                    "packed": [
                        pack(token_ids[start:end], bit_width)
                        for start, end in pairwise(bounds)
                    ],
                }
            )
            offset += bounds[-1]


def _unpack_documents(
    batches: Iterator[pa.RecordBatch], bit_width: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, doc_ids, doc_offsets, packed in zip(
            *batch.columns, strict=True
        ):
            offsets = doc_offsets.values.to_numpy()
            flat_ids = unpack(packed.as_buffer(), bit_width, 0, offsets[-1])
            if as_bytes:
                token_ids = [
                    flat_ids[start:end].tobytes() for start, end in pairwise(offsets)
                ]
            else:
                token_ids = arrays.to_list_array(
                    flat_ids.astype(np.int32), np.diff(offsets)
                )
            columns = [
                doc_ids.values,
                block_start.as_py() + offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
