"""Token ids of documents as ORC files, sorted by document id.

ORC keeps integers in run-length encoding. Each file is cut into stripes that
tasks read on their own; row indexes and Bloom filters on the document id let
a lookup skip stripes and row groups that cannot hold it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qualimetry.llm.tokens import slices
from qualimetry.plans.storage import new_run_dir, shared_dir

#: White space as byte-level tokenizers see it (str.isspace also counts the four separators 1C to 1F).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of white space with what follows it. No token of a byte-level tokenizer crosses from other text into white space.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACES = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c))
#: Ids of known pieces that a task keeps at most.
KNOWN_IDS = 4_000_000
#: Files whose places are broadcast, at about 100 bytes each.
BROADCAST_FILES = 500_000
ORC_OPTIONS = {"orc.stripe.size": 64 << 20, "orc.row.index.stride": 10_000, "orc.bloom.filter.fpp": 0.01, "compression": "zstd"}


class _Pieces(dict):
    """Numbers for pieces of text; one that is looked up for the first time gets the next number."""

    def __init__(self, known: Iterable[tuple[str, int]] = ()):
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        number = self[piece] = len(self)
        return number


class Encoder:
    """Encodes texts with a tokenizer, each distinct piece of text only once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # a marker's name within a text is text
        split = self.tokenizer.pre_tokenizer
        self.by_piece = self.tokenizer.normalizer is None and type(split).__name__ == "ByteLevel" and not split.add_prefix_space
        if self.by_piece:
            # The vocabulary spells each byte as one character.
            vocabulary = self.tokenizer.get_vocab()
            self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known, self.ids, self.ends = _Pieces(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Drop the later half of the pieces; those met first hold the frequent words."""
        kept = len(self.known) // 2
        self.known = _Pieces(islice(self.known.items(), kept))
        self.ids, self.ends = self.ids[: self.ends[kept]], self.ends[: kept + 1]

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and how many each has."""
        coded = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int32), *coded]), np.array([len(c) for c in coded], np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of new pieces.

        Pieces that start with white space and end without are encoded as one
        text, which is much faster than each alone; no token crosses their
        borders, so the tokens' bytes tell where a piece ends.
        """
        joint = [self.by_piece and p[0] in SPACES and p[-1] not in SPACES for p in pieces]
        run = [p for p, j in zip(pieces, joint) if j]
        ids, _ = self._encode(["".join(run)])
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum([len(p.encode()) for p in run])) + 1 if run else np.zeros(0, np.int64)
        others, counts = self._encode([p for p, j in zip(pieces, joint) if not j])
        # Ids stand in the order run, others; ``place`` finds each piece's there.
        sizes = np.concatenate([np.diff(ends, prepend=0), counts])
        ids, starts = np.concatenate([ids, others]), np.cumsum(sizes) - sizes
        place = np.empty(len(pieces), np.int64)
        place[np.flatnonzero(joint)], place[np.flatnonzero(~np.array(joint))] = np.arange(len(run)), np.arange(len(run), len(pieces))
        self.ids = np.concatenate([self.ids, _gather(ids, starts[place], sizes[place])])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes[place])])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and where each text's ids end."""
        found = [PIECE.findall(t) if self.by_piece else [t] for t in texts]
        pieces = list(chain.from_iterable(found))
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        which = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        sizes = self.ends[which + 1] - self.ends[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return _gather(self.ids, self.ends[which], sizes), ends[np.cumsum([len(f) for f in found], dtype=np.int64)]


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, which later tasks find with what it knows."""
    return Encoder(definition)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write (key, ``start``, ``n_tokens``, ``ids``) of every document to ``folder``, in ascending order of the key.

    ``tokenizer`` is the path of a tokenizers JSON file on the driver.
    ``end_id`` closes each document, also an empty or null one. ``start``
    counts the ids before the document within its file. Documents without a
    key come first; rows that share a key stand in order of their text.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = _encoder(definition), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, ends = encoder([t or "" for t in rows.column(1).to_pylist()])
                ids = np.insert(ids, ends, end_id)
                offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                values = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.record_batch([rows.column(0), pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), values], ["key", "start", "n_tokens", "ids"])
                start += len(ids)

    kind = docs.schema[key].dataType.simpleString()
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")
    coded = ordered.mapInArrow(encode, f"key {kind}, start bigint, n_tokens bigint, ids array<int>").withColumnRenamed("key", key)
    coded.write.options(**{k: str(v) for k, v in ORC_OPTIONS.items()}, **{"orc.bloom.filter.columns": key}, maxRecordsPerFile=0).orc(folder)


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """(key, ``start``, ``n_tokens``, ``ids``) as stored in ``folder``; ``start`` now counts the ids of all files before as well.

    How many ids each file holds comes from its small columns alone. A filter
    on the key reaches the files' indexes.
    """
    shared_dir(spark)
    stored = spark.read.orc(folder).withColumn("__file", F.col("_metadata.file_name"))
    files = stored.groupBy("__file").agg(F.min(key).alias("__first"), F.sum("n_tokens").alias("__size")).checkpoint()
    earlier = Window.orderBy(F.col("__first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = files.select("__file", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    if files.count() <= BROADCAST_FILES:
        before = F.broadcast(before)  # else the ids would be shuffled to meet a few numbers
    return stored.join(before, "__file").select(key, (F.col("start") + F.col("__before")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, ``start``, ``n_tokens``, ``ids_crc32``): length and CRC-32 of each document's ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.asarray(lists.offsets)
            data = memoryview(np.asarray(lists.values).astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema[key].dataType.simpleString()
    return tokens.select(key, "start", "ids").mapInArrow(check, f"key {kind}, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, write them as token files and check what the files hold; one row per document.

    ``tokenizer`` defaults to the 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = new_run_dir(spark, "token_files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{source}/documents.parquet"), folder, tokenizer, end_id=2)
    return token_checksums(read_token_files(spark, folder))
