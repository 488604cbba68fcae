"""Quality rules for whole texts, run as a cascade that tries the cheapest effective rule first."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.llm.tokens import WORD
from qualimetry.plans.storage import shared_dir

#: Documents, on average, on which the rules' cost and selectivity are estimated, and the tasks that measure them.
SAMPLE_ROWS, SAMPLE_TASKS = 2000, 8
SYMBOLS = "[#*$%&|<>]"

#: A text is rejected if any of these holds. ``{text}`` stands for the text; the measures of ``text_measures`` may be used.
RULES = {
    "symbols": "n_symbols > 0.4 * n_words",
    "word_length": "word_chars > 12 * n_words or word_chars < 2.5 * n_words",
    "repeated_lines": "2 * n_dup_lines > regexp_count({text}, '\\n') + 1",
    "capitals": "char_length(regexp_replace({text}, '\\\\p{Lu}+', '')) < 0.7 * char_length({text})",
    "letters": "char_length(regexp_replace({text}, '\\\\P{L}+', '')) < 0.5 * word_chars",
}


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, though ``then`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur again: equal windows are neighbours once sorted."""
    hashes = lambda all_: F.transform(all_, lambda word, i: F.struct(F.xxhash64(word, F.get(all_, i + 1), F.get(all_, i + 2)).alias("h"), i.alias("i")))
    # A filter on the result may carry this expression to the text, so the words are bound here and not found anew for each of them.
    windows = _with(words, lambda all_: F.sort_array(F.slice(hashes(all_), F.lit(1), F.greatest(F.size(all_) - 2, F.lit(0)))))
    again = lambda all_: F.filter(all_, lambda w, i: (w["h"] == F.get(all_, i + 1)["h"]) | (w["h"] == F.get(all_, i - 1)["h"]))
    gaps = lambda places: F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
    starts = _with(windows, lambda all_: F.sort_array(F.transform(again(all_), lambda w: w["i"])))
    return _with(starts, lambda places: F.aggregate(gaps(places), F.lit(0), lambda a, b: a + b))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (null text: all 0).

    ``n_repeat_words`` counts the words inside three-word windows that the text
    holds more than once. Windows are hashed and sorted within the row, so
    equal ones stand side by side and no text leaves its task.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    docs = docs.withColumns({"__words": F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), "__lines": lines})
    words = F.col("__words")
    return docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(value, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": _repeated_words(words).cast("long"),
    }).drop("__words", "__lines")


def cascade_order(measured: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules, those with the most rejections per second of work first, as estimated on ``measured``."""
    rates = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rows, rejected = measured.agg(F.count(F.lit(1)), F.count_if(F.expr(rule))).first()
        rates[name] = rejected / max(1, rows) / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -rates[name])


def apply_quality_rules(docs: DataFrame, rules: dict[str, str] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with the measures of ``text_measures`` and ``passed``: no rule rejects the text.

    The rules' order is estimated on about ``SAMPLE_ROWS`` documents drawn from
    all and changes only the cost: each text is tried until the first rule
    rejects it. A rule that gives null does not reject. Columns of the new
    names in the input are replaced.
    """
    shared_dir(docs.sparkSession)
    rules = {name: rule.replace("{text}", f"`{text}`") for name, rule in rules.items()}
    order = list(rules)
    if len(rules) > 1:
        drawn = docs.sample(min(1.0, SAMPLE_ROWS / max(1, docs.count())), seed=1).repartition(SAMPLE_TASKS)
        order = cascade_order(text_measures(drawn, text).checkpoint(), rules)
    rejected = F.lit(False)
    for name in reversed(order):
        rejected = F.when(F.expr(rules[name]), True).otherwise(rejected)
    return text_measures(docs, text).withColumn("passed", ~rejected)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is fit for training."""
    judged = apply_quality_rules(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"),
    )
