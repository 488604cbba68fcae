"""Language of whole texts, by cross-parsing them against labelled text of each language."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.llm import tokens

#: Labelled text learned per language: so many documents, and of them so many bytes in all.
TRAINING_DOCS, TRAINING_BYTES = 200, 50_000
#: Texts are parsed in pieces of this many bytes, thousands of pieces side by side.
PIECE = 256
UNKNOWN = "und"

_parsers: dict[tuple, "CrossParser"] = {}


def folded(text: str) -> Column:
    """The text in lower case, each run of ASCII characters other than letters turned into one space."""
    return F.lower(F.regexp_replace(text, "[\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", " "))


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return moves


class CrossParser:
    """Counts, per language, the phrases a text splits into when each is the longest match in the language's sample."""

    def __init__(self, samples: dict[str, bytes]):
        self.langs = sorted(samples)
        used = sorted(set(b"".join(samples.values())))
        self.symbols = np.zeros(256, np.int64)
        self.symbols[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        # An automaton has at most twice as many states as its text has bytes.
        kind = np.int32 if 4 * width * (sum(map(len, samples.values())) + len(samples)) < 2**31 else np.int64
        tables, offset = [], 0
        for lang in self.langs:
            moves = suffix_automaton(samples[lang])
            # An entry is twice the place of the next state's row, plus 1 where a phrase ends before the byte.
            row = np.full(width, 2 * offset + 1, kind)
            for c, to in moves[0].items():
                row[self.symbols[c]] = 2 * (offset + to * width) + 1
            table = np.tile(row, (len(moves), 1))
            at = [(s, c, to) for s, m in enumerate(moves) for c, to in m.items()]
            s, c, to = np.array(at, np.int64).reshape(-1, 3).T
            table[s, self.symbols[c]] = 2 * (offset + to * width)
            tables.append(table.ravel())
            self.roots = [*getattr(self, "roots", []), offset]
            offset += table.size
        self.table = np.concatenate(tables)
        self.scale = np.array([math.log2(max(2, len(samples[lang]))) for lang in self.langs])

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases per text (rows) and language (columns), times the bits that point at a place in the sample."""
        out = np.zeros((len(offsets) - 1, len(self.langs)))
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        if not len(owner):
            return out
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = offsets[owner] + within * PIECE
        size = np.minimum(PIECE, offsets[owner + 1] - begin)
        order = np.argsort(-size, kind="stable")
        owner, begin, size = owner[order], begin[order], size[order]
        symbols = self.symbols[data]
        reach = np.searchsorted(-size, -np.arange(PIECE), side="left")  # pieces longer than each step
        state = np.repeat(np.array(self.roots, self.table.dtype)[:, None], len(owner), axis=1)
        count = np.ones(state.shape, np.int32)
        for step in range(PIECE):
            n = reach[step]
            if not n:
                break
            move = self.table[state[:, :n] + symbols[begin[:n] + step].astype(self.table.dtype)]
            count[:, :n] += move & 1
            state[:, :n] = move >> 1
        for k in range(len(self.langs)):
            out[:, k] = np.bincount(owner, count[k], len(sizes))
        return out * self.scale


def language_samples(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A bounded sample of folded text per language: parts of ``TRAINING_DOCS`` documents, ``TRAINING_BYTES`` in all.

    Documents are chosen by a hash of their key, among those with a key, text
    and language. Repeated rows count once; of different texts under one key
    and language the first in order is taken.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(key).isNotNull() & F.col(text).rlike("\\p{L}"))
    by = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    ranked = usable.select(key, lang).withColumn("__n", F.dense_rank().over(by)).where(F.col("__n") <= TRAINING_DOCS)
    chosen = [r[0] for r in ranked.select(key).distinct().collect()]
    found: dict[str, list[bytes]] = {}
    start = F.substring(folded(text), 1, TRAINING_BYTES)
    rows = usable.where(F.col(key).isin(chosen)).groupBy(lang, key).agg(F.min(start).alias("text")).collect() if chosen else []
    for r in sorted(rows, key=lambda r: (r[0], str(r[1]), r[2])):
        found.setdefault(r[0], []).append(r[2].encode())
    out = {}
    for name, texts in found.items():
        # Short texts give all they have; what they leave unused goes to the longer ones.
        left, share = TRAINING_BYTES, {}
        for i, i_text in enumerate(sorted(texts, key=len)):
            share[i] = i_text[: left // (len(texts) - i)]
            left -= len(share[i])
        out[name] = b" ".join(share.values())
    return out


def identify_languages(docs: DataFrame, samples: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; the language whose sample parses the text into the fewest phrases wins.

    A phrase is the longest run of the text that occurs in the language's
    sample, as its suffix automaton finds it; counts are weighted by the
    logarithm of the sample's size. ``score`` is 0 for a tie between the best
    two languages and nears 1 with their distance. A text that is null or has
    no letter, or any text if there are no samples, is ``und`` with score 0.
    Equal counts go to the language that sorts first. Columns of these names
    in the input are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_ = tuple((k, hash(v)) for k, v in sorted(shared.value.items()))
        if id_ not in _parsers and shared.value:
            _parsers.clear()
            _parsers[id_] = CrossParser(shared.value)
        parser = _parsers.get(id_)
        for batch in batches:
            for part in tokens.slices(batch, "__text", 2 << 20):
                lang, score = [UNKNOWN] * len(part), np.zeros(len(part))
                if parser:
                    data, offsets = tokens.utf8(part["__text"])
                    cost = parser.phrases(data, offsets)
                    best = cost.argmin(1)
                    if len(parser.langs) > 1:
                        two = np.partition(cost, 1, axis=1)
                        score = 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9)
                    else:
                        score = np.ones(len(part))
                    lettered = np.asarray(part["__letters"].fill_null(False))
                    score = np.where(lettered, np.clip(score, 0, 1), 0.0)
                    lang = [parser.langs[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                kept = [part[c] for c in part.schema.names if c not in ("__text", "__letters")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(lang, pa.string()), pa.array(score)], [*(c for c in part.schema.names if c not in ("__text", "__letters")), "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for field in schema.fields:
        field.nullable = True
    return docs.withColumns({"__text": folded(text), "__letters": F.col(text).rlike("\\p{L}")}).mapInArrow(parse, schema)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document, learned from labelled documents outside a held-out third."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(F.lit(1))
    samples = language_samples(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
