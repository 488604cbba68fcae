"""Conversation trees, ranked search and token files against plain Python; all texts and chat turns are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from qualimetry.llm import conversation_tree, ranked_search, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tree_by_hand(convs):
    """Nodes of {conversation: [(role, text), ...]} as prefix_tree describes them."""
    members = defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = Counter(n[:-1] for n in members if n)
    below = {n: [m for m in members if m[: len(n)] == n] for n in members}
    out = []
    for n, own in members.items():
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below[n] if m)
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(n))
        parent = min(members[n[:-1]]) if n else None
        out.append((min(own), len(n), parent, len(own), children[n], sum(not children[m] for m in below[n]), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("wide", [0.001, 0.2])
def test_conversation_tree(spark, monkeypatch, wide):
    monkeypatch.setattr(conversation_tree, "WIDE_SHARE", wide)
    rng = random.Random(3)
    convs = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "größer", ""])) for _ in range(rng.randrange(5))] for c in range(-3, 90)}
    convs |= {c: [("user", "same"), ("bot", "copy 😀")] for c in range(200, 330)}
    convs |= {400: [("user", f"long {i}") for i in range(300)], 401: [("a", "b:c")], 402: [("a:b", "c")]}
    rows = [(c, t if t else None, r or None, x or None, "clash") for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "clash")], "conv_id bigint, turn int, role string, text string, node string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id bigint")
    assert sorted(map(tuple, conversation_tree.prefix_tree(turns, ids).collect()), key=lambda r: r[:2]) == tree_by_hand(convs)


def test_conversation_tree_of_few_rows(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    none = spark.createDataFrame([], schema)
    assert conversation_tree.prefix_tree(none).collect() == []
    only = conversation_tree.prefix_tree(none, spark.createDataFrame([(7,), (5,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in only] == tree_by_hand({7: [], 5: []})
    twice = spark.createDataFrame([(1, 2, "a", "xy")] * 2, schema)
    assert sorted(map(tuple, conversation_tree.prefix_tree(twice).collect())) == tree_by_hand({1: [("a", "xy")] * 2})


def search_by_hand(docs, items, k=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = [(i, Counter(split(t))) for i, t in docs]
    found = [(i, c, c.total()) for i, c in found if c]
    total, df = sum(n for *_, n in found), Counter(t for _, c, _ in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts, n in found:
            m = 100 - 75 + (75 * n * len(found)) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(found) + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * ((1000000000 * counts[t]) // (1000 * counts[t] + 8 * m)) for t in split(text) if counts[t]), doc))
        out += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0 and x[1] is not None)[:k])]
    return sorted(out)


@pytest.mark.parametrize("group_terms, cells", [(4096, 4 << 20), (5, 50)])
def test_ranked_search(spark, monkeypatch, group_terms, cells):
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", group_terms)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "x_y", "Über-All", "10"]
    text = lambda n: " ".join(words[min(63, int(rng.expovariate(0.08)))] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 440)] + [(900, None), (901, ""), (902, " -- "), (903, "w1 " * 30_000), (None, docs[7][1])]
    items = [(i, text(rng.randrange(1, 25))) for i in range(20)] + [(20, docs[7][1]), (21, None), (22, "absent"), (23, "w59 " * 200)]
    schema = "doc_id bigint, text string, score string"
    got = ranked_search.search_documents(
        spark.createDataFrame([(*d, "clash") for d in docs], schema).repartition(5), spark.createDataFrame(items + items[:2], "item_id bigint, text string")
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == search_by_hand(docs, items)


def test_ranked_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.search_documents(docs.limit(0), items).collect() == []
    assert ranked_search.search_documents(docs, items.limit(0)).collect() == []


def test_pruning_bounds_hold_for_sums_beyond_doubles():
    big = np.int64(1) << 54
    group = ranked_search.ItemGroup([(0, {0: 1, 1: 1})], 2, np.int64)
    group.search(np.array([5, 6, 7]), np.array([[big, 1], [big, 2], [big, 3]]))
    assert group.docs.tolist() == [[7, 6]] and group.scores.tolist() == [[big + 3, big + 2]]


ODD_TEXTS = [
    None, "", " ", "one", "two  spaces,\n\n tab\tand\r\nlines ", "it's we'll THEY'RE", "<|endoftext|> within a text <|endoftext|>", "a\x1cb \x1c c!\x1d!", "!\xa0! 　 x  y ​ z",
    "naïve café 東京 タワー 😀😀", "x" * 5000, "word " * 30_000, "  ", "\n", "1234 567,89", "end \n", *(f"!{chr(c)}! a{chr(c)} {chr(c)}b" for c in (9, 28, 31, 133, 160, 5760, 6158, 8203, 8232, 65279)),
]


def test_token_files(spark, tmp_path):
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    docs = [(3 * i, t, i) for i, t in enumerate(ODD_TEXTS)] + [(None, "nobody's text", 1), (3, "", 0)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, ids int").repartition(6)
    token_files.write_token_files(frame, str(tmp_path / "t"), TOKENIZER, end_id=2)
    stored = token_files.read_token_files(spark, str(tmp_path / "t"))
    want, at = [], 0
    for key, text, _ in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((key, at, len(ids), ids))
        at += len(ids)
    order = lambda r: r[1]
    assert sorted(map(tuple, stored.collect()), key=order) == want
    sums = sorted(map(tuple, token_files.token_checksums(stored).collect()), key=order)
    assert sums == [(k, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for k, s, n, ids in want]
    assert stored.where("doc_id = 9").count() == 1


def test_token_files_of_an_empty_table(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "t"), TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).collect() == []


def test_pieces_are_forgotten_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_IDS", 3)
    encoder, plain = token_files.Encoder(open(TOKENIZER).read()), Tokenizer.from_file(TOKENIZER)
    for texts in (["some words here", "and more words"], ["other words", ""], ["some words here"]):
        ids, ends = encoder(texts)
        assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [plain.encode(t).ids for t in texts]
