"""Tokenised training data on disk, in training order.

Texts become sequences of fixed length in token ids.  A keyed Feistel
permutation, walked along its cycles until it lands in range, gives every
sequence its place in the shuffled order without any task knowing the others.
The places are cut into ranges; each range is written as one shard of
fixed-stride rows, so a reader can seek to any step and resume there.
"""

from __future__ import annotations

import base64
import math
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from factorlake.llm.textarrays import mix
from factorlake.session import materialize, scratch_path

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LENGTH = 512
SHARD_BYTES = 64_000_000
ROUNDS = 6


def feistel(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, applied to ``index``."""
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 32)) * np.uint64(ROUNDS + 1))
    out = np.asarray(index, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        out[walking] = left << np.uint64(half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Byte-pair encoding from a rank file; its first free id ends a document."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|end|>": max(ranks.values()) + 1})


def _sequencer(rank_file: bytes, length: int, size: int, per_document: int, shards: int, key: int):
    def cut(batches):
        tokens = encoding(rank_file)
        end = tokens.max_token_value
        for batch in batches:
            rows = []
            for row, (number, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), strict=True)):
                ids = np.append(tokens.encode_to_numpy(text.as_py() or "", disallowed_special=()), end).astype(np.uint16)
                for piece, lo in enumerate(range(0, len(ids), length)):
                    rows.append((row, number * per_document + piece, piece, ids[lo : lo + length].tobytes()))
            if not rows:
                continue
            row, index, piece, data = zip(*rows, strict=True)
            place = feistel(np.array(index), size, key)
            shard = (place.astype(np.float64) / size * shards).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int64()), pa.array(place), pa.array(shard), pa.array(data, pa.binary())],
                names=["id", "piece", "place", "shard", "tokens"],
            )

    return cut


def _writer(folder: str, length: int, end: int):
    """Write the shards of one task; a file appears under its name only when whole."""

    def write(batches):
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        open_shard, out, temporary, step = None, None, "", 0

        def close():
            if out is not None:
                out.close()
                system.move(temporary, f"{root}/shard-{open_shard:08d}.bin")

        for batch in batches:
            steps, sums, counts = [], [], []
            for shard, tokens in zip(batch.column(3).to_pylist(), batch.column(4), strict=True):
                if shard != open_shard:
                    close()
                    open_shard, step = shard, 0
                    temporary = f"{root}/.shard-{shard:08d}-{uuid.uuid4().hex}"
                    out = system.open_output_stream(temporary)
                data = tokens.as_py()
                counts.append(len(data) // 2)
                data += np.full(length - counts[-1], end, np.uint16).tobytes()
                out.write(data)
                steps.append(step)
                sums.append(zlib.crc32(data))
                step += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], batch.column(3), pa.array(steps, pa.int64()), pa.array(counts, pa.int32()), pa.array(sums, pa.int64())],
                names=["id", "piece", "shard", "step", "n_tokens", "crc32"],
            )
        close()

    return write


def write_training_order(
    docs: DataFrame,
    rank_file: str,
    folder: str | None = None,
    key: int = 1,
    length: int = LENGTH,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write shuffled token shards to ``folder`` and return their index.

    The index has one row per sequence: (slot, shard, step, id, piece, n_tokens,
    crc32).  ``slot`` is the place in the whole training order; the sequence is
    the ``step``-th row of ``shard-<shard>.bin``, ``2 * length`` bytes of
    little-endian 16-bit ids, filled up with the end id.  Every text ends
    with that id, so an empty or NULL text is one sequence of one token.
    Ids must not be negative; a NULL id orders as 0.  Repeated ids share a place and
    stay neighbours.  By default the folder is a new one in the shared folder.
    """
    folder = folder or scratch_path(docs.sparkSession, "shards")
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    with open(rank_file, "rb") as file:
        ranks = file.read()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("number"), F.col(text_column).alias("text"))
    seen = rows.agg(F.max("number"), F.max(F.octet_length("text")), F.sum(F.octet_length("text"))).first()
    per_document = (seen[1] or 0) // length + 1  # a token has at least one byte
    size = ((seen[0] or 0) + 1) * per_document
    shards = (seen[2] or 0) // shard_bytes + 1
    kind = dict(docs.dtypes)[id_column]
    cut = rows.mapInArrow(
        _sequencer(ranks, length, size, per_document, shards, key), f"id {kind}, piece long, place long, shard long, tokens binary"
    )
    dealt = cut.repartition(shards, "shard").sortWithinPartitions("shard", "place", "id", "piece", F.crc32("tokens"))
    end = encoding(ranks).max_token_value
    written = dealt.mapInArrow(_writer(folder, length, end), f"id {kind}, piece long, shard long, step long, n_tokens int, crc32 long")
    written = materialize(written, "index")
    sizes = written.groupBy("shard").agg((F.max("step") + 1).alias("rows"))
    # one row per shard, so a single task can add them up
    first = sizes.select("shard", (F.sum("rows").over(W.orderBy("shard")) - F.col("rows")).alias("first"))
    return written.join(first, "shard").select(
        (F.col("first") + F.col("step")).alias("slot"), "shard", "step", F.col("id").alias(id_column), "piece", "n_tokens", "crc32"
    )
