"""Token ids of a corpus in compressed binary tables.

A file row is a segment: the ids of consecutive documents, cut into blocks of
a fixed number of ids. A block is transposed into planes, so that all low
bytes (or bits) lie together, then all second ones and so on; each plane is
compressed with zstandard. `chunk_ends` is the segment's chunk index: where
each plane of each block ends within `payload`. Segments are Parquet rows, so
that Spark commits them task by task and reads them from any shared store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.bpe import codec
from retailstar.llm.words import slices

_FIELDS = "part int, first long, payload binary, chunk_ends array<long>, lengths array<long>"


def pack(ids: np.ndarray, block: int = 1 << 16, bits: bool = False) -> tuple[bytes, list[int]]:
    """Planes of all blocks, compressed, and the end of each plane. Four byte
    planes a block, or 32 bit planes."""
    squeeze = zstandard.ZstdCompressor(level=3)
    chunks: list[bytes] = []
    for start in range(0, len(ids), block):
        raw = np.ascontiguousarray(ids[start : start + block], "<u4").view(np.uint8).reshape(-1, 4)
        planes = np.packbits(np.unpackbits(raw, axis=1, bitorder="little"), axis=0).T if bits else raw.T
        chunks += (squeeze.compress(plane.tobytes()) for plane in planes)
    return b"".join(chunks), np.cumsum([len(chunk) for chunk in chunks], dtype=np.int64).tolist()


def unpack(payload: bytes, chunk_ends: list[int], count: int, block: int = 1 << 16, bits: bool = False) -> np.ndarray:
    """The ids that pack() was given."""
    expand, width = zstandard.ZstdDecompressor(), 32 if bits else 4
    starts = [0, *chunk_ends]
    out = [np.zeros(0, "<u4")]
    for k in range(0, len(chunk_ends), width):
        planes = [np.frombuffer(expand.decompress(payload[starts[i] : starts[i + 1]]), np.uint8) for i in range(k, k + width)]
        raw = np.stack(planes)
        if bits:
            size = min(block, count - k // width * block)
            raw = np.packbits(np.unpackbits(raw, axis=1)[:, :size], axis=0, bitorder="little")
        out.append(np.ascontiguousarray(raw.T).view("<u4").ravel())
    return np.concatenate(out)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, segment: int = 1 << 20, bits: bool = False) -> None:
    """Encode every whole text, append `end_id` to each, and write all ids in
    ascending order of the id column to the new folder `path`.

    Rows with one id lie side by side in an undefined order; null ids come
    first. A null text is empty and holds the end id alone. An empty table
    gives files without rows. A document never spans segments, which hold at
    least `segment` ids unless they end their part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, first = codec(tokenizer, 1_000_000), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        keys: list[pa.Array] = []
        held = 0

        def flush() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            payload, ends = pack(np.frombuffer(b"".join(ids), "<u4"), bits=bits)
            row = {"part": [part], "first": [first], "payload": [payload], "chunk_ends": [ends], "lengths": [lengths]}
            values = pa.concat_arrays(keys)
            columns = [pa.array(row[f.name], f.type) for f in fields]
            return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)], [*row, "ids"])

        for batch in slices(batches, text_col, 1 << 20):
            ids += (x + end for x in own.encode([text or "" for text in batch.column(1).to_pylist()]))
            keys.append(batch.column(0))
            held = sum(map(len, ids)) // 4
            if held >= segment:
                yield flush()
                first += held
                ids, keys, held = [], [], 0
        if ids:
            yield flush()

    end = int(end_id).to_bytes(4, "little")
    fields = [pa.field("part", pa.int32()), pa.field("first", pa.int64()), pa.field("payload", pa.binary()), pa.field("chunk_ends", pa.list_(pa.int64())), pa.field("lengths", pa.list_(pa.int64()))]
    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The text's hash spreads rows that share an id, or have none, over several parts.
    ordered = rows.repartitionByRange(parts, id_col, F.xxhash64(text_col)).sortWithinPartitions(id_col)
    ordered.mapInArrow(run, f"{_FIELDS}, ids array<{kind}>").write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", bits: bool = False) -> DataFrame:
    """Documents in the files: the id column, `start` (ids in all documents
    before it), and `tokens` (ids as little-endian unsigned 32-bit integers,
    the end id included)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
                lengths = np.array(row["lengths"].as_py(), np.int64)
                raw = unpack(row["payload"].as_py(), row["chunk_ends"].as_py(), int(lengths.sum()), bits=bits).tobytes()
                ends = np.cumsum(lengths)
                tokens = [raw[4 * a : 4 * b] for a, b in zip(ends - lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([row["ids"].values, pa.array(row["first"].as_py() + ends - lengths), pa.array(tokens, pa.binary())], [id_col, "start", "tokens"])

    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType.simpleString()
    # One row for each written part; every part needs the ids in all earlier ones.
    totals = files.groupBy("part").agg(F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(row.n for row in totals)]).tolist()
    offsets = spark.createDataFrame([(row.part, n) for row, n in zip(totals, before, strict=False)], "part int, before long")
    placed = files.join(F.broadcast(offsets), "part").withColumn("first", F.col("first") + F.col("before"))
    return placed.select("first", "payload", "chunk_ends", "lengths", "ids").mapInArrow(run, f"`{id_col}` {kind}, start long, tokens binary")
