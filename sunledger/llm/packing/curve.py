"""Pack documents into sequences in space-filling curve order.

Each document's hashed token counts are projected to a low-dimensional space where similar documents are close, and
a Hilbert curve maps that point to a sort key. Documents are range-sorted by key and concatenated, and the resulting
token stream is split into sequences. Each sequence therefore holds related texts, and only the last may be partial.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.common.arrays import (
    sizes_to_offsets,
    pack_column,
    expand_ranges,
    slice_by_size,
    unpack_column,
)
from sunledger.llm.common.frames import stage_to_parquet, with_exclusive_prefix_sum
from sunledger.llm.common.texts import SLICE_BYTES, apply_text_udf
from sunledger.llm.packing.hilbert import hilbert_keys
from sunledger.llm.packing.token_ids import TextEncoder

# Token counts are hashed into 2 ** _FEATURE_BITS features.
_FEATURE_BITS = 14
_ENCODED_DOC_TYPE = pa.struct(
    {"curve_key": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}
)
_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize `(doc_id, text)` rows, append `end_id` to each, and split the ids into pieces that fill sequences.

    Returns one row per piece with `doc_id`, `start` (token offset within the document), `length`, `ids`
    (little-endian uint32), `doc_tokens`, `sequence_id` and `offset` (both 0-based), and the document's `curve_key`.
    The result is independent of partitioning. The tokenizer file is read on the driver and broadcast. Other columns
    are ignored.

    A null or blank text yields only `end_id`, and a long text spans multiple sequences. Duplicate rows are each
    packed. Ties on the key are broken by `doc_id`, nulls first. Empty input gives empty output.
    """
    if sequence_length < 1 or end_id < 0 or not 2 <= dimensions <= 16:
        raise ValueError(
            "sequence_length must be positive, end_id not negative, and dimensions between 2 and 16"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Until they are split into pieces, ids are stored in the smallest dtype that fits the vocabulary.
    id_type = np.min_scalar_type(
        max(end_id, *TextEncoder(tokenizer_json).tokenizer.get_vocab().values())
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    encoded_col = apply_text_udf(
        partial(
            _encode,
            shared=tokenizer_broadcast,
            end_id=end_id,
            id_type=id_type,
            dimensions=dimensions,
        ),
        _ENCODED_DOC_TYPE,
    )
    encoded_docs = docs.select("doc_id", encoded_col.alias("encoded")).select(
        "doc_id", "encoded.*"
    )
    staged_docs = stage_to_parquet(
        encoded_docs.withColumns(
            {"ids_hash": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        ),
        "tokens",
    )

    sort_keys = ["curve_key", "doc_id", "ids_hash", "row"]
    stream_offsets = with_exclusive_prefix_sum(
        staged_docs.drop("ids"), sort_keys, "doc_tokens", "place"
    ).select("row", "place")
    docs_with_offsets = staged_docs.join(
        stream_offsets.hint("shuffle_hash"), "row"
    ).select("doc_id", "ids", "place", "curve_key")

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["ids"]).to_numpy(), SLICE_BYTES
            ):
                yield _pieces(batch[row_slice], id_type, sequence_length)

    return docs_with_offsets.mapInArrow(
        split_into_pieces,
        f"doc_id {docs_with_offsets.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate `pack_documents` pieces into rows of `sequence_id`, `n_tokens`, `ids` and the pieces' `offsets`.

    A partial sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from a Gaussian random projection of its normalized, sqrt-scaled token counts."""
    num_docs = len(offsets) - 1
    features = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    doc_feature_keys = (
        np.repeat(np.arange(num_docs) << _FEATURE_BITS, np.diff(offsets)) | features
    )
    doc_feature_keys, counts = np.unique(doc_feature_keys, return_counts=True)
    doc_indices, features, weights = (
        doc_feature_keys >> _FEATURE_BITS,
        doc_feature_keys & (1 << _FEATURE_BITS) - 1,
        np.sqrt(counts),
    )
    projection = np.random.default_rng(0).standard_normal(
        (dimensions, 1 << _FEATURE_BITS)
    )
    points = np.column_stack(
        [
            np.bincount(doc_indices, weights * direction[features], num_docs)
            for direction in projection
        ]
    )
    points = points / np.sqrt(np.diff(offsets).clip(1))[:, None]
    # The coordinates are approximately standard normal, so this sigmoid spreads them evenly over the grid.
    bits = 60 // dimensions
    cells = (1 + np.tanh(0.85 * points)) / 2 * ((1 << bits) - 1)
    return hilbert_keys(cells.astype(np.int64), bits)


def _encode(
    texts: pa.Array, shared: Broadcast, end_id: int, id_type: np.dtype, dimensions: int
) -> pa.Array:
    # Workers reuse a broadcast value across tasks, so storing the encoder in it also preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    ids, offsets = shared.value["encoder"].encode(texts)
    sizes = np.diff(offsets) + 1
    terminated_ids = pack_column(
        np.insert(ids.astype(id_type), offsets[1:], end_id), sizes_to_offsets(sizes)
    )
    return pa.StructArray.from_arrays(
        [compute_curve_keys(ids, offsets, dimensions), sizes, terminated_ids],
        _ENCODED_DOC_TYPE.names,
    )


def _pieces(
    docs: pa.RecordBatch, id_type: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries. `place` is each document's start offset in the token stream."""
    ids, offsets = unpack_column(docs["ids"], id_type)
    doc_starts = docs["place"].to_numpy()
    sizes = np.diff(offsets)
    piece_counts = (
        (doc_starts + sizes - 1) // sequence_length - doc_starts // sequence_length + 1
    )
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    sequence_ids = expand_ranges(doc_starts // sequence_length, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(
            (doc_starts + sizes)[doc_indices], (sequence_ids + 1) * sequence_length
        )
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "ids": pack_column(ids.astype("<u4"), sizes_to_offsets(lengths)),
            "doc_tokens": sizes[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": docs["curve_key"].take(doc_indices),
        }
    )
