"""The best-matching documents of each item of a query set, by weighted shared terms.

Exact search over two trees: nodes of items and nodes of documents hold the
highest value of every term below them. The product of two nodes bounds the
score of every item and document in them, so a pair of nodes whose bound
cannot enter the weakest of the items' current best lists is left out whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualimetry.plans.storage import new_run_dir

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z change to small letters.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Text of the items that are searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Cells of a task's table of documents and terms.
CELLS = 4 << 20
#: Terms of an item group, unless a single item has more.
GROUP_TERMS = 4096
ITEM_LEAF, DOC_LEAF, FAN_OUT = 8, 16, 8


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class Node:
    """Rows ``start`` to ``end`` of a table, with the highest value of each column among them."""

    start: int
    end: int
    highest: np.ndarray
    below: list[Node]


def tree(table: np.ndarray, leaf: int) -> Node:
    """A hierarchy over the rows of ``table`` in their order."""
    level = [Node(a, min(a + leaf, len(table)), table[a : a + leaf].max(0), []) for a in range(0, len(table), leaf)]
    while len(level) > 1:
        groups = [level[i : i + FAN_OUT] for i in range(0, len(level), FAN_OUT)]
        level = [Node(g[0].start, g[-1].end, np.max([n.highest for n in g], 0), g) for g in groups]
    return level[0]


class ItemGroup:
    """Items with few terms in all, their tree, and the best documents found for each so far."""

    def __init__(self, items: list[tuple[int, dict[int, int]]], k: int, kind: type):
        # Items that share their rarest (highest numbered) term stand together, so that nodes hold few terms.
        items = sorted(items, key=lambda i: max(i[1]))
        self.numbers, self.k = [n for n, _ in items], k
        self.terms = np.array(sorted({t for _, counts in items for t in counts}))
        self.counts = np.zeros((len(items), len(self.terms)), kind)
        for row, (_, counts) in enumerate(items):
            self.counts[row, np.searchsorted(self.terms, list(counts))] = list(counts.values())
        self.top = tree(self.counts, ITEM_LEAF)
        self.scores = np.zeros((len(items), k), kind)
        self.docs = np.full((len(items), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, table: np.ndarray) -> None:
        """Enter the documents ``ids``, whose terms have the values in ``table``, into the items' best lists."""
        order = np.argsort(table.argmax(1), kind="stable")  # documents with the same strongest term stand together
        ids, table = ids[order], table[order]
        top = tree(table, DOC_LEAF)
        pending = [(float(self.top.highest @ top.highest), self.top, top)]
        while pending:
            bound, items, docs = pending.pop()
            # An equal score may still win by a smaller document id.
            if bound <= 0 or bound < self.scores[items.start : items.end, -1].min():
                continue
            if not items.below and not docs.below:
                self._enter(items, ids[docs.start : docs.end], table[docs.start : docs.end])
                continue
            if docs.below and (not items.below or docs.end - docs.start > items.end - items.start):
                pairs = [(items, d) for d in docs.below]
                bounds = np.array([d.highest for d in docs.below]) @ items.highest
            else:
                pairs = [(i, docs) for i in items.below]
                bounds = np.array([i.highest for i in items.below]) @ docs.highest
            # The most promising pair comes next: what it finds rules out more of the others.
            pending += [(bounds[n], *pairs[n]) for n in np.argsort(bounds)]

    def _enter(self, items: Node, ids: np.ndarray, table: np.ndarray) -> None:
        found = self.counts[items.start : items.end] @ table.T
        weakest = self.scores[items.start : items.end, -1]
        for row in np.flatnonzero((found.max(1) >= weakest) & (found.max(1) > 0)):
            hit = np.flatnonzero((found[row] >= weakest[row]) & (found[row] > 0))
            at = items.start + row
            scores, docs = np.concatenate([self.scores[at], found[row, hit]]), np.concatenate([self.docs[at], ids[hit]])
            best = np.lexsort((docs, -scores))[: self.k]
            self.scores[at], self.docs[at] = scores[best], docs[best]


def _groups(items: dict[int, dict[int, int]], k: int, kind: type) -> list[ItemGroup]:
    """Items in groups of at most ``GROUP_TERMS`` distinct terms; an item with more has its own."""
    groups, group, seen = [], [], set()
    for item in sorted(items.items(), key=lambda i: max(i[1])):
        if group and len(seen | item[1].keys()) > GROUP_TERMS:
            groups.append(ItemGroup(group, k, kind))
            group, seen = [], set()
        group.append(item)
        seen |= item[1].keys()
    return [*groups, ItemGroup(group, k, kind)] if group else groups


def count_terms(docs: DataFrame, vocabulary: list[bytes], key: str, text: str) -> DataFrame:
    """(key, ``n_terms``, ``terms``, ``counts``) of every document with a term; ``terms`` are places in ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(vocabulary)}.get
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                if words:
                    found = Counter(map(place, words))
                    found.pop(None, None)
                    rows.append((doc, len(words), list(found), list(found.values())))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["key", "n_terms", "terms", "counts"])

    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
    return docs.select(F.col(key).cast("bigint"), text).mapInArrow(count, "key bigint, n_terms bigint, terms array<int>, counts array<bigint>")


def _search_block(docs: DataFrame, texts: list[str], k: int, key: str, text: str) -> DataFrame:
    """(``item``, ``doc``, ``score``, ``rank``) for the items ``texts``, numbered in their order."""
    spark = docs.sparkSession
    wanted = {n: Counter(terms(t)) for n, t in enumerate(texts)}
    vocabulary = sorted({t for counts in wanted.values() for t in counts})
    folder = new_run_dir(spark, "term_counts")
    count_terms(docs, vocabulary, key, text).write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the items' own terms
    # Terms are numbered by weight, so the rarest term of an item has its highest number.
    weights = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for i, n in held.items()}
    ranked = sorted(weights, key=lambda i: (weights[i], i))
    number = np.full(len(vocabulary), -1)
    number[ranked] = np.arange(len(ranked))
    weight = np.array([weights[i] for i in ranked], np.int64)
    place = {vocabulary[i]: n for n, i in enumerate(ranked)}
    items = {n: {place[t]: c for t, c in counts.items() if t in place} for n, counts in wanted.items()}
    items = {n: counts for n, counts in items.items() if counts}
    # A term adds less than a million times its weight. Below 2**53 the faster doubles hold every sum exactly.
    most = max((sum(c * int(weight[t]) for t, c in counts.items()) for counts in items.values()), default=0) * 1_000_000
    kind = np.float64 if most < 1 << 53 else np.int64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _groups(items, k, kind)
        for batch in batches:
            ids, size = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            ends = np.asarray(batch.column(2).offsets)
            term, tf = number[np.asarray(batch.column(2).values)], np.asarray(batch.column(3).values)
            length = 25 + 75 * n_docs * size // n_terms
            row = np.repeat(np.arange(len(ids)), np.diff(ends))
            value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
            for group in groups:
                width = len(group.terms)
                column = np.minimum(np.searchsorted(group.terms, term), width - 1)
                own = group.terms[column] == term
                step = max(1, min(1024, CELLS // width))
                for a in range(0, len(ids), step):
                    b = min(a + step, len(ids))
                    part = slice(ends[a] - ends[0], ends[b] - ends[0])
                    here = own[part]
                    table = np.zeros((b - a, width), kind)
                    table[row[part][here] - a, column[part][here]] = value[part][here]
                    group.search(ids[a:b], table)
        for group in groups:
            at, place = np.nonzero(group.scores > 0)
            columns = [np.array(group.numbers, np.int64)[at], group.docs[at, place], group.scores[at, place].astype(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], ["item", "doc", "score"])

    found = counted.where("key IS NOT NULL").mapInArrow(search, "item bigint, doc bigint, score bigint")
    # Each task leaves k documents per item at most.
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(item_key, ``rank``, key, ``score``): the ``k`` documents with the highest score above 0 for each item.

    A document's score adds up, over an item's terms with repeats, the term's
    weight (rare terms weigh more) times a value that grows with the term's
    share of the document. Equal scores rank by ascending key. Scores are
    whole numbers, the same on every run.

    Equal item rows count once; items that share an id but not their text are
    ranked each on its own. Null texts have no terms. Documents without a key
    count in the weights but cannot be listed. The documents are read once
    for every 16 MB of items.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "search_results")
    schema = f"item_id {items.schema[item_key].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(folder)

    def search(block: list) -> None:
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], f"item bigint, {schema.split(',')[0]}")
        found = _search_block(docs, [t for _, t in block], k, key, text)
        found.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score").write.mode("append").parquet(folder)

    block, size = [], 0
    for item, words in items.select(item_key, item_text).distinct().toLocalIterator():
        block.append((item, words))
        size += len(words or "")
        if size > BLOCK_BYTES:
            search(block)
            block, size = [], 0
    if block:
        search(block)
    return spark.read.parquet(folder).toDF(item_key, "rank", key, "score")


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """The ten best-matching documents of every benchmark item."""
    return search_documents(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
