"""Groups of near-duplicate documents, by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.llm.tokens import LOWER
from qualimetry.operators.components import connected_components
from qualimetry.plans.storage import new_run_dir

#: Fingerprints that one task compares with each other at a time; larger cells are split into pairs of parts.
CELL_ROWS = 8192
_BYTE_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    found = text.translate(LOWER).split()
    joined = b" ".join(found)
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(joined, 42)] if found else []
    gaps = (np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps[words - 1 :], len(joined)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], 42) for a, b in zip(starts, ends)]


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes. Eight bits are counted at once, one in each byte of a word."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 4096):
        part = hashes[at : at + 255 * 4096]
        blocks = np.arange(0, len(part), 255)
        for bit in range(8):
            lanes = np.add.reduceat((part >> np.uint64(bit)) & _BYTE_LANES, blocks)
            counts[bit::8] += lanes.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return sum(1 << int(b) for b in np.flatnonzero(2 * counts > len(hashes)))


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``fingerprint``): the 64-bit SimHash of each whole text, as a signed long.

    Features are ``shingle``-word sequences of the text in ASCII lower case,
    each as often as it occurs; a shorter text is one feature, and a text
    without words (or null) has fingerprint 0.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [_majority(np.array(_shingle_hashes((x.as_py() or "").encode(), shingle), np.uint64)) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(digest, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def _links(cell: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one cell within ``radius`` bits, directly or over others.

    Rows are sorted by cell. Bit planes hold one bit of all fingerprints side
    by side, so comparing the planes with themselves, shifted by s, gives the
    differing bits of every row and the row s further on, 64 rows per machine
    word. Carry-save counters add them up; they start so that they overflow
    past the radius. Words whose rows have all overflowed are dropped, and a
    cell is left as soon as all of it is connected.
    """
    n = len(cell)
    edge = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
    start, end = np.repeat(edge[:-1], np.diff(edge)), np.repeat(edge[1:], np.diff(edge))
    label, row = np.arange(n), np.arange(n)
    live = row[end - row > 1]
    if not len(live):
        return live, live
    padded = (int(np.diff(edge).max()) + n) // 64 + 3
    planes = np.zeros((64, padded * 8), np.uint8)
    for b in range(64):
        bits = np.packbits(((values >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little")
        planes[b, : len(bits)] = bits
    planes = planes.view(np.uint64)
    width = int(radius).bit_length()
    first, shift = (1 << width) - 1 - radius, 1
    while len(live):
        words = np.unique(live >> 6)
        step = max(1, min(64, 8192 // len(words)))
        shifts = np.repeat(np.arange(shift, shift + step), len(words))
        words = np.tile(words, step)
        rows = words[:, None] * 64 + np.arange(64)
        inside = np.append(end, 0)[np.minimum(rows, n)] > rows + shifts[:, None]
        over = ~np.packbits(inside, axis=1, bitorder="little").view(np.uint64)[:, 0]
        counters = [np.full(len(words), np.uint64(0xFFFFFFFFFFFFFFFF) if first >> k & 1 else np.uint64(0)) for k in range(width)]
        far, by = words + (shifts >> 6), (shifts & 63).astype(np.uint64)
        for b in range(64):
            if b % 8 == 0:
                some = over != np.uint64(0xFFFFFFFFFFFFFFFF)
                if not some.all():
                    words, shifts, far, by, over = words[some], shifts[some], far[some], by[some], over[some]
                    counters = [c[some] for c in counters]
                if not len(words):
                    break
            plane = planes[b]
            carry = plane[words] ^ ((plane[far] >> by) | ((plane[far + 1] << np.uint64(1)) << (np.uint64(63) - by)))
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
        near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(bool)
        at, bit = np.nonzero(near)
        a = words[at] * 64 + bit
        b = a + shifts[at]
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(label, high[apart], low[apart])
            while not np.array_equal(label, up := label[label]):
                label = up
        shift += step
        whole = np.repeat(np.maximum.reduceat(label, edge[:-1]) == edge[:-1], np.diff(edge))
        live = live[(end[live] - live > shift) & ~whole[live]]
    linked = np.flatnonzero(label != row)
    return linked, label[linked]


def fingerprint_links(values: DataFrame, radius: int = 4) -> DataFrame:
    """(``a``, ``b``) links that connect all ``fingerprint`` values within ``radius`` bits of each other.

    Not every near pair is listed: fingerprints that others already connect
    get no link of their own. The bits are cut into ``radius`` + 2 blocks; two
    fingerprints within the radius agree on at least two of them, so they meet
    in a cell of some pair of blocks. Cells with more than ``CELL_ROWS`` rows
    are split into parts and every pair of parts is compared in its own task.
    """
    count = radius + 2
    cuts = [64 * i // count for i in range(count + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    value = F.col("fingerprint")
    keys = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(masks[a] | masks[b])))) for i, (a, b) in enumerate(combinations(range(count), 2))]
    rows = values.select("fingerprint", F.explode(F.array(*keys)).alias("cell"))
    large = rows.groupBy("cell").count().where(F.col("count") > CELL_ROWS).select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    large = large.checkpoint()
    if not large.isEmpty():
        part = F.pmod(F.xxhash64(F.lit("part"), value), F.col("parts")).cast("int")
        pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("cell", F.least(part, other), F.greatest(part, other))))
        split = rows.join(large, "cell").select("fingerprint", pairs.alias("cell"))
        rows = rows.join(large, "cell", "left_anti").select("fingerprint", "cell").unionByName(split)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(cell: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            a, b = _links(cell, found.view(np.uint64), radius)
            return pa.record_batch([pa.array(found[a]), pa.array(found[b])], ["a", "b"])

        cell, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cell = np.concatenate((cell, batch.column(0).to_numpy()))
            found = np.concatenate((found, batch.column(1).to_numpy()))
            last = np.searchsorted(cell, cell[-1]) if len(cell) else 0
            if last > 4 * CELL_ROWS:
                yield out(cell[:last], found[:last])
                cell, found = cell[last:], found[last:]
        if len(cell):
            yield out(cell, found)

    return rows.select("cell", "fingerprint").repartition("cell").sortWithinPartitions("cell", "fingerprint").mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``fingerprint``, ``component``): the smallest key reachable over fingerprints within ``radius`` bits.

    One row per input row. Rows without a key take part and count for nobody's
    smallest key; a group made of such rows alone has a null component.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "fingerprints")
    fingerprints(docs, shingle, key, text).write.parquet(folder)
    marked = spark.read.parquet(folder)
    values = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    linked = connected_components(fingerprint_links(values.select("fingerprint"), radius))
    groups = values.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    least = groups.groupBy("root").agg(F.min("first").alias("component"))
    return marked.join(groups.join(least, "root").select("fingerprint", "component"), "fingerprint").select(key, "fingerprint", "component")


def one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document left of each near-duplicate group, the one with the smallest key.

    Rows without a key stay. Of rows that repeat the smallest key of their group one stays.
    """
    groups = near_duplicate_groups(docs, shingle, radius, key, text).checkpoint()
    gone = groups.where(F.col(key) > F.col("component")).select(key).distinct()
    kept = docs.join(gone, key, "left_anti").select(docs.columns)
    repeated = groups.where(f"`{key}` = component").groupBy(key).count().where("count > 1").select(key).checkpoint()
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, key, "left_anti").select(docs.columns).unionByName(kept.join(repeated, key, "left_semi").select(docs.columns).dropDuplicates([key]))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and the smallest document id of its near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
