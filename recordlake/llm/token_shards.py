"""Binary shards of token ids, with Elias-Fano encoded document boundaries instead of a 64-bit offset table.

Shard layout (all little-endian):

1. the concatenated token ids of all documents, as 16-bit integers, or 32-bit if the vocabulary requires it;
2. each document's offset and the total token count, Elias-Fano encoded;
3. the document ids as deltas from the first, Elias-Fano encoded (documents with a null id come last, with no entry);
4. a footer: the first document id, the byte sizes of sections 2 and 3, the bytes per token id, and a signature.

This lets a trainer memory-map the token ids directly. The folder's manifest lists each shard with its ``start``
offset in the corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from recordlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    slice_by_size,
)
from recordlake.llm.elias_fano import EliasFano
from recordlake.llm.storage import (
    create_file,
    repartition_by_file,
    new_file_name,
    open_file,
    read_manifest,
    resolve_output_folder,
    write_manifest,
)
from recordlake.llm.tasks import iter_text_chunks, sanitized_text
from recordlake.llm.tokenizer import Encoder, make_encoder_factory
from recordlake.operators.ordering import with_running_totals

SHARD_TOKENS = 2**28

_FOOTER_FORMAT = "<qIIB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_SIGNATURE = b"TOKENS01"
_TEXT_BYTES_PER_BATCH = 2**21
_TOKENS_PER_BATCH = 2**20
_DOCUMENTS_PER_BATCH = 2**13


class TokenShard:
    """Random-access reader for an open shard. Only the index is loaded; token ids are read on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_SIGNATURE):
            raise ValueError("the file is not a whole token shard")
        self._first_id, offset_bytes, id_bytes, self._width, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_start = file.size() - _FOOTER_BYTES - id_bytes - offset_bytes
        self._offsets = EliasFano.from_bytes(file.read_at(offset_bytes, index_start))
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(id_bytes, index_start + offset_bytes)
        )
        self._file = file
        if self.offsets(len(self), len(self))[0] * self._width != index_start:
            raise ValueError("the shard's index does not match its ids")

    def __len__(self) -> int:
        return self._offsets.size - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this shard."""
        return self.tokens(*self.offsets(index, index + 1))

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of the documents in ``[start, stop)``, followed by the end offset of the last."""
        return self._offsets.select(start, stop + 1).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        deltas = self._doc_ids.select(
            min(start, self._doc_ids.size), min(stop, self._doc_ids.size)
        )
        ids = pa.array(deltas.view(np.int64) + self._first_id)
        return pa.concat_arrays([ids, pa.nulls(stop - start - len(ids), pa.int64())])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at((stop - start) * self._width, start * self._width),
            f"<u{self._width}",
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write shards to a new ``folder`` in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Duplicate rows are preserved, null ids sort last, and ties are
    broken by a hash of the text. An empty corpus produces an empty manifest. A task rolls over to a new shard once
    the current one reaches ``shard_tokens``; documents are never split. ``tokenizer_file`` is read only on the driver.
    """
    folder = resolve_output_folder(docs.sparkSession, folder)
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitized_text(),
        xxhash64("text").alias("text_hash"),
    )
    write_partition = partial(
        _write_shards,
        folder=folder,
        get_encoder=get_encoder,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    shards = texts.orderBy(asc_nulls_last("doc_id"), "text_hash").mapInArrow(
        write_partition, "file string, n_documents bigint, n_tokens bigint"
    )
    running_totals = with_running_totals(
        shards.withColumn("corpus", lit(0)), ["corpus"], ["file"], ["n_tokens"]
    )
    write_manifest(
        running_totals.selectExpr(
            *shards.columns, "running_n_tokens - n_tokens AS start"
        ),
        folder,
    )


def read_token_shards(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` includes the end id. It is an array, or packed unsigned little-endian 32-bit integers with ``as_bytes``.
    """
    shards = repartition_by_file(read_manifest(spark, folder).select("uri", "start"))
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return shards.mapInArrow(partial(_read_shards, as_bytes=as_bytes), schema)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    get_encoder: Callable[[], Encoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoder = get_encoder()
    chunks = iter_text_chunks(batches, _TEXT_BYTES_PER_BATCH)
    bytes_per_token = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    for shard_index, first_chunk in enumerate(chunks):
        file_name = new_file_name(shard_index, ".tokens")
        doc_ids = []
        lengths = []
        n_tokens = 0
        with create_file(f"{folder}/{file_name}") as file:
            for chunk in chain([first_chunk], chunks):
                token_ids, chunk_offsets = encoder.encode(chunk["text"])
                file.write(
                    np.insert(token_ids, chunk_offsets[1:], end_id).astype(
                        f"<u{bytes_per_token}"
                    )
                )
                doc_ids.append(chunk["doc_id"].drop_null().to_numpy().copy())
                lengths.append(np.diff(chunk_offsets) + 1)
                n_tokens += len(token_ids) + chunk.num_rows
                # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()
                if n_tokens >= shard_tokens:
                    break
            offsets = lengths_to_offsets(np.concatenate(lengths))
            file.write(_index(offsets, np.concatenate(doc_ids), bytes_per_token))
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [len(offsets) - 1],
                "n_tokens": [n_tokens],
            }
        )


def _index(offsets: np.ndarray, doc_ids: np.ndarray, bytes_per_token: int) -> bytes:
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    sections = [
        EliasFano.encode(values.view(np.uint64)).to_bytes()
        for values in (offsets, doc_ids - first_id)
    ]
    return b"".join(
        [
            *sections,
            struct.pack(
                _FOOTER_FORMAT,
                first_id,
                *map(len, sections),
                bytes_per_token,
                _SIGNATURE,
            ),
        ]
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["uri"]) as file:
            shard = TokenShard(file)
            for first_doc in range(0, len(shard), _DOCUMENTS_PER_BATCH):
                lengths = np.diff(
                    shard.offsets(
                        first_doc, min(first_doc + _DOCUMENTS_PER_BATCH, len(shard))
                    )
                )
                for batch_slice in slice_by_size(lengths, _TOKENS_PER_BATCH):
                    yield _read_document_batch(
                        shard,
                        first_doc + batch_slice.start,
                        first_doc + batch_slice.stop,
                        entry["start"],
                        as_bytes,
                    )


def _read_document_batch(
    shard: TokenShard, start: int, stop: int, shard_start: int, as_bytes: bool
) -> pa.RecordBatch:
    offsets = shard.offsets(start, stop)
    token_ids = shard.tokens(offsets[0], offsets[-1]).astype("<i4")
    batch_offsets = offsets - offsets[0]
    return pa.record_batch(
        {
            "doc_id": shard.doc_ids(start, stop),
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": (
                binary_array(token_ids, 4 * batch_offsets).cast(pa.binary())
                if as_bytes
                else list_array(token_ids, batch_offsets)
            ),
        }
    )
