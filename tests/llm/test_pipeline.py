"""The corpus pipeline over a small made-up corpus: what each stage does shows in the result."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SOUNDS = {"aa": ["ba", "be", "na", "no", "ri", "lo"], "bb": ["sch", "ung", "eit", "ver", "zu", "ge"]}


def prose(seed, words=120, lang="aa"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(2, 5))) for _ in range(words))


def run(spark, folder, rows, items=()):
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id: r for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_every_stage_takes_effect(spark, tmp_path):
    item, shared = prose(900, 30), prose(901, 60)
    rows = [(i, prose(i, lang="bb" if i % 2 else "aa"), "bb" if i % 2 else "aa") for i in range(20)]
    rows += [(20, None, "aa"), (21, "12 34", None), (22, prose(1, lang="bb"), "bb"), (23, prose(23, lang="bb"), None)]
    rows += [(24, f"{prose(24)} {shared}", "aa"), (25, f"{shared} {prose(25)}", "aa"), (26, f"{prose(26, 40)} {item} {prose(27, 40)}", "aa")]
    got = run(spark, tmp_path, rows, [(1, item)])
    assert set(got) == set(range(20)) | {23, 24, 25}  # no text, no letter, a copy and a benchmark item are gone
    assert got[23].lang == "bb"
    assert got[24].text.endswith(shared) and got[25].text.strip() == prose(25)
    assert all(r.copies >= 1 and r.n_chars == len(r.text) for r in got.values())


def test_corpus_without_labels_is_kept(spark, tmp_path):
    got = run(spark, tmp_path, [(i, prose(i), None) for i in range(5)] + [(9, "...", None)])
    assert set(got) == set(range(5)) and all(r.lang is None for r in got.values())


def test_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, []) == {}
