"""SentencePiece encoding via a lookup table of the corpus's distinct words, and decoding.

If no piece has a space marker after another character, no merge crosses a word boundary. A text can
then be tokenized as independent *chunks*: its words, each with its leading spaces.

1. Each block of documents is dictionary-encoded into its distinct chunks and a *layout*, which maps
   each position to a chunk.
2. Chunks are hash-partitioned into shards, where each distinct chunk is tokenized once.
3. The token ids are shuffled back to their blocks and joined to the layout by position.

Each word is shuffled once per block regardless of its frequency, which avoids hot keys. A block
sends each shard one compressed message, which also carries an equal slice of the block's layout.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, replace
from sentencepiece import SentencePieceProcessor

from ridemix.llm.expressions import text_or_empty
from ridemix.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    list_array,
    map_batches,
    lengths_to_offsets,
    group_sorted_batches,
    ship_library,
)

MODEL_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 16 << 20

_SPACE_MARKER = "▁"
_CHUNK_PATTERN = re.compile(b" +[^ ]*")
_MESSAGE_SCHEMA = (
    "block long, shard int, lengths binary, content binary, layout array<binary>"
)
_CHUNK_BATCH_SIZE = 1 << 16

# A prime larger than any partition count, so block ids with this stride spread evenly over tasks.
_BLOCK_STEP = 2_654_435_761


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each ``text``, without BOS or EOS tokens.

    Null or empty text yields no ids, and long text is never truncated. Each input row produces one
    output row, even if its id is null or duplicated. Other columns are ignored. Empty input returns
    an empty result.

    Args:
        model_path: Defaults to the model in the ``TOKENIZER_DIR`` directory. Models that normalise
            their input or have pieces that span words are rejected.
        with_decoded: Add a ``decoded`` column with the text decoded from the ids.
        block_bytes: Bytes of text that share one chunk dictionary; bounds a task's memory usage.
        shards: Number of lookup table shards, each of which must fit in a task's memory; allow one
            per million distinct words. Defaults to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    model_proto = _read_model(model_path)
    _validate_tokenizer(SentencePieceProcessor(model_proto=model_proto))
    model = spark.sparkContext.broadcast(model_proto)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = shards or num_partitions
    # Sort so that a retried task produces the same blocks.
    texts = docs.select(
        col("doc_id").cast("long"),
        replace(text_or_empty(), lit(_SPACE_MARKER), lit(" "))
        .cast("binary")
        .alias("text"),
    ).sortWithinPartitions("doc_id", "text")
    requests = map_batches(
        texts,
        _split_into_shards,
        _MESSAGE_SCHEMA,
        shards=shards,
        block_bytes=block_bytes,
    )
    responses = map_batches(
        requests.repartitionById(shards, "shard"),
        _tokenize_shard,
        _MESSAGE_SCHEMA,
        model=model,
    )
    responses_by_block = responses.repartitionById(
        num_partitions, (col("block") % num_partitions).cast("int")
    )
    return map_batches(
        responses_by_block.sortWithinPartitions("block", "shard"),
        _assemble_documents,
        "doc_id long, ids array<int>" + ", decoded string" * with_decoded,
        model=model,
        with_decoded=with_decoded,
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a new or replaced ``decoded`` column; null ids yield an empty string."""
    ship_library(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(_read_model(model_path))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        return (_decode(processor, ids) for ids in batches)

    return encoded.withColumn("decoded", decode_udf("ids"))


def _read_model(path: str | None) -> bytes:
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    ).read_bytes()


def _validate_tokenizer(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
        raise ValueError("the model has pieces that span words")
    probe = " A  \ufb01\té\n "
    if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            "the model must keep its input as it is, behind one leading space"
        )


def _pack(numbers: Sequence[int] | np.ndarray, dtype: str = "<i4") -> bytes:
    """Byte-shuffle and compress integers, so that the high-order bytes take almost no space."""
    values = np.ascontiguousarray(numbers, dtype)
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _unpack(packed: bytes, dtype: str = "<i4") -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.frombuffer(
        planes.reshape(np.dtype(dtype).itemsize, -1).T.tobytes(), dtype
    )


def _pack_slots(slots: np.ndarray) -> list[bytes]:
    """Pack dictionary slots. They are assigned sequentially, so a new slot only needs a flag."""
    is_repeat = np.diff(np.maximum.accumulate(slots), prepend=-1) == 0
    return [_pack(np.packbits(is_repeat), "u1"), _pack(slots[is_repeat])]


def _unpack_slots(packed_bitmap: bytes, packed_repeats: bytes, size: int) -> np.ndarray:
    is_repeat = np.unpackbits(_unpack(packed_bitmap, "u1"), count=size).view(bool)
    slots = np.cumsum(~is_repeat, dtype=np.int32) - 1
    slots[is_repeat] = _unpack(packed_repeats)
    return slots


def _build_message(
    block: int, shard: int, items: Sequence[bytes], layout: list[bytes]
) -> pa.RecordBatch:
    """Build a shuffle message whose items are chunks in a request, or token ids in a response."""
    return pa.record_batch(
        {
            "block": [block],
            "shard": np.int32([shard]),
            "lengths": [_pack(list(map(len, items)))],
            "content": [zstandard.compress(b"".join(items), 6)],
            "layout": [layout],
        }
    )


def _split_into_shards(batches: Batches, shards: int, block_bytes: int) -> Batches:
    """Dictionary-encode each block and yield one request message per shard."""
    partition_id = TaskContext.get().partitionId()
    for block_index, docs in enumerate(rebatch_by_bytes(batches, "text", block_bytes)):
        chunk_to_slot = defaultdict(count().__next__)
        doc_slots = [
            np.fromiter(
                map(
                    chunk_to_slot.__getitem__,
                    _CHUNK_PATTERN.findall(text and b" " + text),
                ),
                np.int32,
            )
            for text in docs["text"].to_pylist()
        ]
        shard_ids = [xxhash.xxh32_intdigest(chunk) % shards for chunk in chunk_to_slot]
        layout = [
            _pack(docs["doc_id"].fill_null(0).to_numpy(), "<i8"),
            _pack(docs["doc_id"].is_null().to_numpy()),
            _pack(list(map(len, doc_slots))),
            _pack(shard_ids),
            *_pack_slots(np.concatenate(doc_slots)),
        ]
        chunks_by_shard = [[] for _ in range(shards)]
        for chunk, shard in zip(chunk_to_slot, shard_ids):
            chunks_by_shard[shard].append(chunk)
        for shard, chunks in enumerate(chunks_by_shard):
            layout_slice = [
                packed[
                    len(packed) * shard // shards : len(packed) * (shard + 1) // shards
                ]
                for packed in layout
            ]
            yield _build_message(
                block_index * _BLOCK_STEP + partition_id, shard, chunks, layout_slice
            )


def _tokenize_shard(batches: Batches, model: Broadcast) -> Batches:
    """Tokenize one shard's requests, caching the token ids of each distinct chunk."""
    processor = SentencePieceProcessor(model_proto=model.value)
    id_dtype = _token_id_dtype(processor)

    @cache
    def encode_chunk(chunk: bytes) -> bytes:
        # The model restores the chunk's leading space, unless its input is empty.
        ids = (
            processor.encode(chunk[1:])
            if len(chunk) > 1
            else [processor.piece_to_id(_SPACE_MARKER)]
        )
        return np.array(ids, id_dtype).tobytes()

    for message in (message for batch in batches for message in batch.to_pylist()):
        content = zstandard.decompress(message["content"])
        bounds = pairwise(lengths_to_offsets(_unpack(message["lengths"])).tolist())
        encoded_chunks = [encode_chunk(content[start:end]) for start, end in bounds]
        yield _build_message(
            message["block"], message["shard"], encoded_chunks, message["layout"]
        )


def _token_id_dtype(processor: SentencePieceProcessor) -> np.dtype:
    return np.min_scalar_type(processor.get_piece_size())


def _assemble_documents(
    batches: Batches, model: Broadcast, with_decoded: bool
) -> Batches:
    processor = SentencePieceProcessor(model_proto=model.value)
    for _, block_batches in group_sorted_batches(batches, "block"):
        messages = pa.Table.from_batches(block_batches).to_pydict()
        layout = [b"".join(slices) for slices in zip(*messages["layout"])]
        null_mask, doc_lengths, shard_ids = map(_unpack, layout[1:4])
        doc_ids = pa.array(_unpack(layout[0], "<i8"), mask=null_mask.astype(bool))
        doc_offsets = lengths_to_offsets(doc_lengths)
        slots = _unpack_slots(*layout[4:], size=doc_offsets[-1])

        content = b"".join(map(zstandard.decompress, messages["content"]))
        ids = np.frombuffer(content, _token_id_dtype(processor))
        token_counts = (
            np.concatenate(list(map(_unpack, messages["lengths"]))) // ids.itemsize
        )
        token_lookup = list_array(ids.astype(np.int32), token_counts)
        slot_to_row = np.argsort(np.argsort(shard_ids, kind="stable"))

        batch_starts = np.unique(
            doc_offsets[:-1] // _CHUNK_BATCH_SIZE, return_index=True
        )[1]
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(doc_lengths)]):
            chunk_tokens = token_lookup.take(
                slot_to_row[slots[doc_offsets[start] : doc_offsets[stop]]]
            )
            token_offsets = chunk_tokens.offsets.take(
                doc_offsets[start : stop + 1] - doc_offsets[start]
            )
            columns = {
                "doc_id": doc_ids[start:stop],
                "ids": pa.ListArray.from_arrays(token_offsets, chunk_tokens.values),
            }
            if with_decoded:
                columns["decoded"] = _decode(processor, columns["ids"])
            yield pa.record_batch(columns)


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    id_lists = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else []
        for row in ids
    )
    return pa.array(
        [processor.decode(row) if row else "" for row in id_lists], pa.string()
    )
