"""Benchmark items that stand in training documents, word for word or nearly so."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.llm.bloom import possible_members
from qualimetry.plans.storage import shared_dir

SHINGLE, SIMILARITY = 5, 0.8
#: Fingerprints are searched in blocks of 8 bits, each with up to 2 wrong bits; that finds all within this radius.
BLOCKS, WRONG_BITS, RADIUS = 8, 2, 23
#: Words are runs of ASCII letters and digits and of non-ASCII characters, in lower case.
PLAIN_WORD = "[a-z0-9\\x{80}-\\x{10FFFF}]+"


def _shingles(text: str, size: int) -> Column:
    """Hashes of all ``size``-word sequences of a text, in order."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(PLAIN_WORD), F.lit(0))
    hashes = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]))
    whole = lambda w: F.slice(hashes(w), F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(0)))
    return F.get(F.transform(F.array(words), whole), F.lit(0))


def _simhash(hashes: str) -> Column:
    """The bits set in over half of the hashes, each hash as often as it occurs."""
    bit = lambda h, b: F.call_function("shiftrightunsigned", h, b).bitwiseAND(1).cast("int")
    count = lambda b: F.aggregate(hashes, F.lit(0), lambda n, h: n + bit(h, b))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda found, b: F.when(2 * count(b) > F.size(hashes), found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(found),
    )


def _shared(a: str, b: str) -> Column:
    """Shingles that two lists have in common, each counted as often as both have it."""
    times = lambda all_, h: F.size(all_) - F.size(F.array_remove(all_, h))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(F.col(a), h), times(F.col(b), h)))


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, ``start``, ``similarity``): the best place of every benchmark item found in a document.

    A document window as long as the item, in words, is compared by its
    five-word shingles, weighted by how often they occur: common over all, at
    least ``similarity``. Items of under five words are one shingle and must
    stand word for word. ``start`` is the place in words, from 0. Null or
    empty texts hold nothing and are found nowhere; a document without a key
    is reported with a null key.

    A window that similar holds nearly all shingles of the item, so it holds
    one of a few spread over it; windows are laid where such an anchor stands.
    Their SimHash fingerprints are looked up among those of the items of that
    length by blocks of bits, and the exact similarity decides.
    """
    shared_dir(docs.sparkSession)
    n_words = F.regexp_count(F.lower(F.coalesce(F.col(item_text), F.lit(""))), F.lit(PLAIN_WORD))
    items = benchmark.select(F.col(item), F.col(item_text).alias("__item_text"), F.least(n_words, F.lit(SHINGLE)).alias("__size")).where("__size > 0").checkpoint()
    found = None
    for size in sorted(r[0] for r in items.select("__size").distinct().collect()):
        part = _find(docs, items.where(F.col("__size") == size), size, similarity, key, text, item)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.join(benchmark.select(item), F.lit(False)).select(key, item, F.lit(0).alias("start"), F.lit(0.0).alias("similarity"))
    best = F.max(F.struct("similarity", -F.col("start"))).alias("best")
    return found.groupBy(key, item).agg(best).select(key, item, (-F.col("best.col2")).alias("start"), F.col("best.similarity").alias("similarity"))


def _find(docs: DataFrame, items: DataFrame, size: int, similarity: float, key: str, text: str, item: str) -> DataFrame:
    items = items.select(item, _shingles("__item_text", size).alias("__wanted")).withColumns({"__length": F.size("__wanted"), "__print": _simhash("__wanted")}).checkpoint()
    longest = items.agg(F.max("__length")).first()[0]
    # A window may lack this many of the item's shingles; one more anchor than that cannot all be missing.
    lacking = F.floor(F.col("__length") * (1 - 2 * similarity / (1 + similarity)) + 1e-9).cast("int")
    places = F.transform(F.sequence(F.lit(0), lacking), lambda i: F.floor(i * F.col("__length") / (lacking + 1)).cast("int"))
    anchors = (
        items.withColumn("__offset", F.explode(places))
        .select(F.get("__wanted", F.col("__offset")).alias("__anchor"), "__length", "__offset").distinct()
    )
    hashed = docs.select(key, _shingles(text, size).alias("__all"))
    at = hashed.select(key, "__all", F.posexplode("__all").alias("__at", "__hash"))
    near = possible_members(at, "__hash", anchors.select("__anchor").distinct(), "__anchor")
    # Only the surroundings of an anchor go on, not the text.
    before = F.greatest(F.col("__at") - longest, F.lit(0))
    near = near.select(key, "__at", "__hash", before.alias("__from"), F.size("__all").alias("__n"), F.slice("__all", before + 1, F.lit(2 * longest)).alias("__near"))
    start = F.greatest(F.least(F.col("__at") - F.col("__offset"), F.col("__n") - F.col("__length")), F.lit(0))
    windows = (
        near.join(anchors, F.col("__hash") == F.col("__anchor"))
        .select(key, "__length", start.alias("start"), F.slice("__near", start - F.col("__from") + 1, F.col("__length")).alias("__window"))
        .withColumn("__same", F.xxhash64("__length", "__window")).checkpoint()
    )
    # The same passage in many documents is looked up once.
    distinct = windows.groupBy("__same", F.col("__length").alias("__of")).agg(F.first("__window").alias("__window")).withColumn("__seen", _simhash("__window"))
    wrong = [sum(1 << b for b in bits) for n in range(WRONG_BITS + 1) for bits in combinations(range(64 // BLOCKS), n)]
    block = lambda c, b: F.call_function("shiftrightunsigned", F.col(c), b * (64 // BLOCKS)).bitwiseAND((1 << 64 // BLOCKS) - 1).cast("int")
    numbers = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    index = (
        items.select(item, "__length", "__print", numbers.alias("__block"))
        .select(item, "__length", "__print", "__block", F.explode(F.array(*map(F.lit, wrong))).alias("__wrong"))
        .select(item, "__length", "__print", F.col("__block").alias("__b"), block("__print", F.col("__block")).bitwiseXOR(F.col("__wrong")).alias("__value"))
    )
    asked = distinct.select("__same", "__of", "__seen", numbers.alias("__block")).withColumn("__bits", block("__seen", F.col("__block")))
    pairs = (
        asked.join(index, (F.col("__of") == F.col("__length")) & (F.col("__block") == F.col("__b")) & (F.col("__bits") == F.col("__value")))
        .where(F.bit_count(F.col("__seen").bitwiseXOR(F.col("__print"))) <= RADIUS).select("__same", F.col(item).alias("__item")).distinct()
    )
    common = _shared("__wanted", "__window")
    judged = (
        pairs.join(distinct.select("__same", "__window"), "__same").join(items.select(item, "__wanted"), F.col("__item").eqNullSafe(F.col(item)))
        .withColumn("__common", common)
        .select("__same", item, (F.col("__common") / (F.size("__wanted") + F.size("__window") - F.col("__common"))).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    return windows.select(key, "start", "__same").join(judged, "__same").select(key, item, "start", "similarity")


def without_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Documents without a key stay."""
    return docs.join(find_contamination(docs, benchmark).select(key).distinct(), key, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return find_contamination(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
