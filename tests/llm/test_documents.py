"""Operators on documents against plain Python over small rows; all texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from qualimetry.llm import contamination, languages, licenses, mixture, near_duplicates, quality_rules, repeated_passages

WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("a", "e", "io", "um", "Or", "é")]
SCHEMA = "doc_id bigint, text string, lang string, source string, block string, size string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n)).strip()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    shared = prose(99, 60)
    texts = {
        1: prose(1, 300), 2: prose(1, 300), 3: prose(1, 299) + " end", 4: f"{prose(4, 100)} {shared} {prose(5, 50)}", 5: f"{shared}\n{prose(6, 80)}",
        6: None, 7: "", 8: " \n\t ", 9: "one", 10: "Ein Wort mehr", 11: f"{prose(7, 30)} {shared}", 12: prose(8, 30_000), 13: "x " * 40, 14: "12 34 !!",
        15: "same line here\n" * 30 + prose(9, 60), 16: "MIT License", 17: "see the Apache license; and CC-BY, or the GNU General Public License.",
    }
    found = [(i, t, "aa" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "clash", "clash") for i, t in texts.items()]
    return [*found, (None, texts[1], None, None, None, None), (None, None, None, None, None, None), found[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block_bytes", [2_000, 8 << 20])
def test_repeated_passages(docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    first = {}
    for i, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = []
    for i, text, *_ in rows:
        w, gone = words(text), set()
        for k in range(len(w) - 12):
            if i is not None and first[tuple(w[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone), gone))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    spans = [{k for s in r.removed for k in range(s.start, s.end)} for r in got]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text)), s) for r, s in zip(got, spans)), key=order) == sorted(expected, key=order)
    assert {r["size"] for r in got} == {"clash", None}
    assert next(r.text for r in got if r.doc_id == 6) is None


def fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Component of every fingerprint by comparing all pairs."""
    root = {p: p for p in prints}
    for a in root:
        for b in root:
            if root[a] != root[b] and (a ^ b).bit_count() <= radius:
                old, new = root[a], root[b]
                root.update({p: new for p, r in root.items() if r == old})
    return root


def test_near_duplicate_groups(docs, rows):
    prints = [fingerprint(r[1]) for r in rows]
    root = groups(prints, 4)
    least = defaultdict(lambda: 1 << 60)
    for r, p in zip(rows, prints):
        least[root[p]] = min(least[root[p]], r[0] if r[0] is not None else 1 << 60)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component) for r in got) == Counter((r[0], p, least[root[p]]) for r, p in zip(rows, prints))
    kept = near_duplicates.one_per_group(docs).where("doc_id is not null")
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v for v in least.values() if v < 1 << 60})


@pytest.mark.parametrize("cell_rows", [20, 8192])
def test_fingerprints_that_many_others_resemble(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", cell_rows)
    rng = random.Random(3)
    values = {0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(100))}
    for center in list(values)[:4]:
        for _ in range(60):
            value = center
            for bit in rng.sample(range(64), rng.randint(1, 7)):
                value ^= 1 << bit
            values.add(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint bigint")).collect()
    root = groups(values, 4)
    linked = {v: v for v in values}
    for a, b in ((r.a % (1 << 64), r.b % (1 << 64)) for r in links):
        assert root[a] == root[b]
        old, new = linked[a], linked[b]
        linked = {v: new if r == old else r for v, r in linked.items()}
    assert len(set(linked.values())) == len(set(root.values()))


def test_text_measures(docs, rows):
    def measures(text):
        text, w = text or "", words(text)
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        often, covered, seen, again = Counter(windows), set(), set(), 0
        for k, x in enumerate(windows):
            covered.update(range(k, k + 3) if often[x] > 1 else ())
        for line in text.split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)

    got = quality_rules.apply_quality_rules(docs)
    assert Counter(tuple(r) for r in got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()) == Counter((r[0], *measures(r[1])) for r in rows)
    # The filter moves below the measures; a text of many words must not be split anew for each of them.
    assert got.where("passed").count() == sum(r.passed for r in got.select("passed").collect())


def test_quality_rules(spark):
    plain = "The river rises early in spring, and the mill by the old bridge starts to turn again.\nNobody minds the noise."
    texts = {plain: True, plain + "\n" + plain.replace(" ", " $% "): False, plain.upper(): False, "\n".join(["Read more here"] * 9): False, "17 22 31 45 : 12 99 - 40": False}
    got = quality_rules.apply_quality_rules(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.passed for r in got} == texts


def test_rules_judge_any_text_column(spark):
    rows = [("THE RIVER RISES EARLY IN SPRING AND THE MILL TURNS", 1), ("The river rises early in spring and the mill turns", 1), (None, 1)]
    got = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "`main body` string, text int"), text="main body").collect()
    assert {r["main body"]: r.passed for r in got} == {rows[0][0]: False, rows[1][0]: True, None: True}


def test_documents_are_kept_by_length_repetition_and_rules(spark, tmp_path):
    line = lambda i: " ".join(f"{w.lower()}{'abcdefghij'[i % 10]}" for w in WORDS[i : i + 10])
    varied = "\n".join(line(i) for i in range(0, 60, 10))
    texts = {1: (varied, False, True), 2: (line(0), True, False), 3: ("\n".join([varied] * 2), True, False), 4: (varied.upper(), False, False), 5: (None, True, False)}
    spark.createDataFrame([(i, t) for i, (t, *_) in texts.items()], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = quality_rules.document_quality(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in got} == {i: (failed, kept) for i, (_, failed, kept) in texts.items()}


def test_blocks_are_cut_by_bytes(spark):
    sizes = [(i, 1 if i % 10 else 900) for i in range(-50, 50)] + [(None, 5000), (7, 1)]
    starts = repeated_passages._block_starts(spark.createDataFrame(sizes, "doc_id bigint, bytes bigint"), "doc_id", 1000).first()[0]
    of = Counter()
    for key, n in sizes:
        if key is not None:
            of[sum(s <= key for s in starts)] += n
    assert starts == sorted(starts) and starts[0] == -50 and max(of.values()) < 1900 and len(of) == sum(n for k, n in sizes if k is not None) // 1000 + 1


def test_languages(spark):
    sounds = {"aa": ["ba", "be", "na", "no", "ri"], "bb": ["sch", "ung", "eit", "ver", "ö"], "cc": ["eau", "ié", "que", "oi", "les"]}
    rng = random.Random(5)
    text = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 3))) for _ in range(n))
    train = spark.createDataFrame([(i, text(lang, 200), lang) for i, lang in enumerate(list(sounds) * 10)], "doc_id bigint, text string, lang string")
    samples = languages.language_samples(train)
    assert set(samples) == set(sounds)
    odd = [(None, "und"), ("", "und"), ("12 %% !", "und")]
    asked = [(text(lang, n), lang) for lang in sounds for n in (8, 50, 3000)] + [(text("aa", 20).upper() + "!!", "aa"), *odd]
    got = languages.identify_languages(spark.createDataFrame(asked, "text string, lang_pred string").withColumn("want", F.col("lang_pred")), samples).collect()
    assert len(got) == len(asked) and all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in languages.identify_languages(train, {}).collect()} == {"und"}


def test_automaton_reads_exactly_the_substrings():
    text = b"abcabxabcd"
    moves = languages.suffix_automaton(text)

    def reads(part):
        state = 0
        for c in part:
            state = moves[state].get(c)
            if state is None:
                return False
        return True

    parts = {text[a:b] for a in range(len(text)) for b in range(a, len(text) + 1)}
    assert all(map(reads, parts)) and not any(reads(p + b"a") for p in parts if p + b"a" not in parts)


def test_licenses(docs):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    exact = lambda i: [(m.label, m.start) for m in got[i].matches if m.exact]
    assert exact(16) == [("mit", 0)] and exact(17) == [("apache", 2), ("cc-by", 5), ("gpl", 9)]
    assert got[6].n_words == 0 and not got[6].matches and not got[1].matches


def test_notice_with_a_changed_word(spark):
    notice = "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated documentation files"
    found = licenses.scan_licenses(spark.createDataFrame([(1, f"Some words. {notice}."), (2, "permission of a person to copy files")], "doc_id bigint, text string")).collect()
    assert {r.doc_id: [(m.label, m.start) for m in r.matches] for r in found} == {1: [("mit", 2)], 2: []}


def test_notice_whose_rarest_words_are_changed_everywhere(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its enclosed papers"
    found = licenses.scan_licenses(spark.createDataFrame([(1, notice)], "doc_id bigint, text string")).collect()
    assert [(m.label, m.start, m.share) for m in found[0].matches] == [("mit", 0, 17 / 20)]


def test_notice_with_words_left_out_or_put_in(spark):
    texts = [
        "Here: Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or freely distribute this very software for any purpose with or without fee is hereby granted.",
        "Permission with or without fee is hereby granted",
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: [(m.label, m.start, m.share) for m in r.matches] for r in found} == {0: [("isc", 1, 19 / 20)], 1: [("isc", 0, 1.0)], 2: []}


def test_versions_and_families_of_licenses(spark):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        gnu.format("General", 3): {"gpl", "gpl-3.0"}, gnu.format("General", 2): {"gpl", "gpl-2.0"}, "GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        gnu.format("Lesser General", "2.1"): {"lgpl", "lgpl-2.1"}, gnu.format("Affero General", 3): {"agpl", "agpl-3.0"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"}, "Licensed under CC BY-NC.": {"cc-by"}, "the Apache License, Version 2.0": {"apache", "apache-2.0"},
        "THIS SOFTWARE IS PROVIDED 'AS IS', WITHOUT ANY EXPRESS OR IMPLIED WARRANTY. IN NO EVENT WILL THE AUTHORS BE HELD LIABLE FOR ANY DAMAGES ARISING FROM THE USE OF THIS SOFTWARE.": {"zlib"},
        "Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": {"bsd-3-clause"},
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: {m.label for m in r.matches} for r in found} == dict(enumerate(texts.values()))


def test_license_names_equal_a_search_word_by_word(spark):
    rng = random.Random(5)
    parts = ["gnu", "General", "public", "license", "apache", "cc", "BY", "mit", "gnu general public license", "MIT License", "4", "0", "naïve"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for r in found:
        w = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", texts[r.doc_id].lower())
        places = [(i, label) for i in range(len(w)) for phrase, label in licenses.PHRASES.items() if w[i : i + len(phrase.split())] == phrase.split()]
        assert r.n_words == len(w) and sorted((m.start, m.label) for m in r.matches if m.exact) == sorted(places)


def test_contamination(spark):
    item, short = prose(50, 40), "only three words"
    w = words(item)
    texts = {
        1: f"{prose(51, 100)} {item} {prose(52, 10)}", 2: item.upper(), 3: " ".join([*w[:39], "other"]), 4: " ".join([*w[:20], "other", *w[21:]]),
        5: prose(53, 200), 6: None, 7: f"It has only three words, so.", 8: " ".join(w[:10]),
    }
    docs = spark.createDataFrame([*texts.items(), (None, item)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): (r.start, round(r.similarity, 3)) for r in contamination.find_contamination(docs, bench).collect()}
    assert got == {(1, 1): (100, 1.0), (2, 1): (0, 1.0), (3, 1): (0, round(35 / 37, 3)), (None, 1): (0, 1.0), (7, 2): (2, 1.0)}
    assert contamination.find_contamination(docs, bench.where("item_id > 2")).count() == 0
    assert sorted(r.doc_id or 0 for r in contamination.without_contamination(docs, bench).collect()) == [0, 4, 5, 6, 8]


def test_targets_share_out_what_small_sources_cannot_take(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 890, 1.0), ("d", 0, 5.0), (None, 50, None)], "source string, source_size bigint, weight double")
    got = {r.source: r.target for r in mixture.source_targets(sources).collect()}
    assert got == {"a": 30, "b": 300, "c": 720, "d": 0, None: 0}


def test_mixture(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["x", "x", "x", "y", None])) for i in range(900)] + [(None, "a b c", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("copies", F.lit("clash"))
    mixed = mixture.mix_sources(docs, mixture.rotating_weights(docs), mixture.word_count())
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    taken, target = Counter(), {r.source: r.target for r in got}
    for r in got:
        taken[r.source] += r["size"] * r.copies
    assert all(abs(taken[s] - t) < 20 for s, t in target.items())
    assert sorted(map(str, got)) == sorted(map(str, mixed.collect()))


def test_documents_without_words_are_not_repeated_beyond_the_limit(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "", "x"), (3, None, "x"), (4, "w " * 90, "y")], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("x", 9), ("y", 1)], "source string, weight int")
    got = {r.doc_id: r.copies for r in mixture.mix_sources(docs, weights, mixture.word_count()).collect()}
    assert got[1] == 3 and max(got.values()) == 3


def test_empty_tables(docs, spark):
    none = docs.where("false")
    bench = spark.createDataFrame([(1, "a b c d e f g h")], "item_id bigint, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert near_duplicates.one_per_group(none).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert languages.language_samples(none) == {}
    assert licenses.scan_licenses(none).count() == 0
    assert contamination.find_contamination(none, bench).count() == 0
    assert mixture.mix_sources(none, mixture.rotating_weights(none), mixture.word_count()).count() == 0


def test_digest_of_the_remaining_words(spark, tmp_path):
    spark.createDataFrame([(1, " a  b\n"), (2, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in repeated_passages.repeated_passages(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_language_samples_take_copies_once(spark):
    """Made up: one document repeated 500 times beside three others."""
    rows = [(1, "copied text", "aa")] * 500 + [(i, t, "aa") for i, t in enumerate(("one", "two", "six"), 2)]
    sample = languages.language_samples(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))["aa"]
    assert sample.count(b"copied") == 1 and all(t in sample for t in (b"one", b"two", b"six"))
