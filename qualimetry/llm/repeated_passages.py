"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualimetry.llm import tokens
from qualimetry.plans.storage import shared_dir

#: Least text in one block of documents, and least text whose windows one task counts at a time.
BLOCK_BYTES, BUCKET_BYTES = 8 << 20, 24 << 20
#: Blocks and buckets hold at least the text of which this much, on average, stands in both one block and one bucket.
SHARED_BYTES = 64


def _block_starts(sizes: DataFrame, key: str, block_bytes: int) -> DataFrame:
    """One row: in ascending order, the first key of every block of about ``block_bytes``.

    ``sizes`` has the key and ``bytes`` of each document and is stored. A block
    exceeds its size by one key's documents at most.
    """
    placed = sizes.where(F.col(key).isNotNull()).repartitionByRange(key).withColumn("__part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    before = placed.groupBy("__part").agg(F.sum("bytes").alias("__n")).select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    upto = F.col("__before") + F.sum("bytes").over(Window.partitionBy("__part").orderBy(key))
    blocks = placed.join(before, "__part").select(key, F.floor(upto / block_bytes).alias("__block")).groupBy("__block").agg(F.min(key).alias("__first"))
    return blocks.agg(F.sort_array(F.collect_list(F.col("__first").cast("long"))).alias("starts"))


def _windows(table: pa.Table, key: str, text: str, size: int):
    """Of a block sorted by key: distinct window hashes, the key rank that has each first, and every window's place.

    Places are row, first word in the row, index into the distinct hashes. Rows without a key have no windows.
    """
    hashes, rows, at, done = [], [], [], 0
    for part in tokens.slices(table, text):
        data, offsets = tokens.utf8(part[text])
        starts, ends, first = tokens.word_bounds(data, offsets)
        found, begin = tokens.window_hashes(tokens.word_hashes(data, starts, ends), first, size)
        row = np.searchsorted(first, begin, side="right") - 1
        hashes.append(found)
        rows.append(row + done)
        at.append(begin - first[row])
        done += len(part)
    hashes, rows, at = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((hashes, np.uint64), (rows, np.int64), (at, np.int64)))
    known = np.asarray(table[key].is_valid())[rows] if len(rows) else np.zeros(0, bool)
    hashes, rows, at = hashes[known], rows[known], at[known]
    ids = table[key].combine_chunks() if isinstance(table[key], pa.ChunkedArray) else table[key]
    rank = np.zeros(len(table), np.int64)
    if len(table) > 1:
        rank[1:] = np.cumsum(np.asarray(pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), True)))
    distinct, owner, index = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, rank[rows[owner]], rows, at, index, rank


def _cut(distinct: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket (an equal range of hash values) begins in the sorted hashes."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(distinct, edges), len(distinct))


def _without(data: np.ndarray, starts: np.ndarray, spans: list[tuple[int, int]]) -> bytes:
    """The text with each span of words (start, end) and the white space after it taken out."""
    kept, at, raw = [], 0, data.tobytes()
    for a, b in spans:
        kept.append(raw[at : starts[a]])
        at = starts[b] if b < len(starts) else len(raw)
    return b"".join(kept) + raw[at:]


def remove_repeated_passages(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every passage taken out that also stands in a document with a smaller key.

    A word goes if a window of ``window`` consecutive words around it also
    starts in a document with a smaller key; windows are judged on the input.
    Added columns: ``n_words``, ``n_removed`` and ``removed``, the maximal
    intervals of removed words (``start`` included, ``end`` not). Columns of
    these names in the input are replaced. A null text stays null and has no
    words; rows without a key neither lose words nor cost others any; rows that share
    a key do not act on each other.

    Documents are dealt into blocks by ranges of the key. Each block sends its
    distinct Rabin-Karp window hashes (64 bits) to be counted, so a passage in
    a third of all documents costs one entry per block; one bit per hash comes
    back, telling whether an earlier block has it. Blocks are cut by bytes of
    text, and grow with the square root of the input (80 MB at 100 TB), as do
    the shares of hashes counted together. So a block sends many hashes at a
    time at any size, and the list of block borders stays small (10 MB then).
    The key is an integer column.
    """
    docs = docs.drop("n_words", "n_removed", "removed")
    columns = docs.columns
    spark = docs.sparkSession
    shared_dir(spark)
    sizes = docs.select(key, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes")).checkpoint()
    size = sizes.agg(F.sum("bytes")).first()[0] or 0
    least = math.isqrt(SHARED_BYTES * size)
    block_bytes = max(BLOCK_BYTES, least)
    n_blocks = size // block_bytes + 1
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / max(BUCKET_BYTES, least)))
    starts = F.col("__starts")
    steps = F.lit([1 << k for k in reversed(range(n_blocks.bit_length()))])
    block = F.aggregate(steps, F.lit(0), lambda lo, step: F.when(F.get(starts, lo + step - 1) <= F.col(key), lo + step).otherwise(lo))
    spread = F.pmod(F.xxhash64(text), F.lit(n_blocks)).cast("int")
    blocked = (
        docs.withColumn("__starts", _block_starts(sizes, key, block_bytes).scalar())
        .withColumn("__block", F.when(F.col(key).isNull(), spread).otherwise(block).cast("int")).drop("__starts")
    )

    def send(table: pa.Table) -> pa.Table:
        distinct = _windows(table.sort_by(key), key, text, window)[0]
        cut = _cut(distinct, buckets)
        some = np.flatnonzero(np.diff(cut))
        return pa.table({
            "bucket": pa.array(some, pa.int32()), "block": pa.array([table["__block"][0].as_py()] * len(some), pa.int32()),
            "hashes": pa.array([distinct[cut[i] : cut[i + 1]].tobytes() for i in some], pa.binary()),
        })

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
        order = np.argsort(whole := np.concatenate(parts), kind="stable")
        again = np.zeros(len(whole), bool)
        again[order[1:]] = whole[order[1:]] == whole[order[:-1]]
        ends = np.cumsum([len(p) for p in parts])
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "seen": pa.array([np.packbits(again[e - len(p) : e]).tobytes() for p, e in zip(parts, ends)], pa.binary()),
        })

    def remove(table: pa.Table, seen: pa.Table) -> pa.Table:
        table = table.sort_by(key)
        distinct, owner, rows, at, index, rank = _windows(table, key, text, window)
        cut, earlier = _cut(distinct, buckets), np.zeros(len(distinct), bool)
        for b, bits in zip(seen["bucket"].to_pylist(), seen["seen"]):
            earlier[cut[b] : cut[b + 1]] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=cut[b + 1] - cut[b])
        gone = earlier[index] | (owner[index] < rank[rows]) if len(index) else np.zeros(0, bool)
        rows, at = rows[gone], at[gone]
        order = np.lexsort((at, rows))
        rows, at = rows[order], at[order]
        texts, words, removed, spans, done = [], [], [], [], 0
        for part in tokens.slices(table, text):
            data, offsets = tokens.utf8(part[text])
            starts, _, first = tokens.word_bounds(data, offsets)
            words.append(np.diff(first))
            lo, hi = np.searchsorted(rows, np.arange(done, done + len(part))), np.searchsorted(rows, np.arange(done, done + len(part)), side="right")
            for i, value in enumerate(part[text]):
                if lo[i] == hi[i]:
                    texts.append(value.as_py())
                    spans.append([])
                    removed.append(0)
                    continue
                begin = at[lo[i] : hi[i]]
                fresh = np.flatnonzero(np.append(True, begin[1:] > begin[:-1] + window))
                own = list(zip(begin[fresh].tolist(), (begin[np.append(fresh[1:], len(begin)) - 1] + window).tolist()))
                texts.append(_without(data[offsets[i] : offsets[i + 1]], starts[first[i] : first[i + 1]] - offsets[i], own).decode())
                spans.append([{"start": a, "end": b} for a, b in own])
                removed.append(sum(b - a for a, b in own))
            done += len(part)
        out = {name: table[name] for name in columns}
        out[text] = pa.array(texts, pa.string())
        out["n_words"] = pa.array(np.concatenate(words) if words else [], pa.int64())
        out["n_removed"] = pa.array(removed, pa.int64())
        out["removed"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.table(out)

    flags = (
        blocked.groupBy("__block").applyInArrow(send, "bucket int, block int, hashes binary")
        .groupBy("bucket").applyInArrow(count, "block int, bucket int, seen binary")
    )
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("removed", span)])
    return blocked.groupBy("__block").cogroup(flags.groupBy("block")).applyInArrow(remove, schema)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its words, how many of them earlier documents repeat, and a digest of what remains."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "\\s+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"), "removed")
