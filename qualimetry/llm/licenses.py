"""Licence notices in whole texts, found over their rarest words and checked word by word."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short names of licences; a text carries the label wherever the whole phrase stands.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of common licence notices: label, notice, and the key phrase that must stand in it.
NOTICES = [
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("bsd-3-clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "may be used to endorse or promote products derived from this software"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", "all copyright and related or neighboring rights"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
]
#: Wordings that tell the version of a licence; they must stand whole.
VERSIONS = {
    "apache license version 2 0": "apache-2.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nc nd 4 0": "cc-by-nc-nd-4.0",
    "cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "gnu affero general public license as published by the free software foundation either version 3": "agpl-3.0",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2.0",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license as published by the free software foundation either version 2 1": "lgpl-2.1",
    "gnu lesser general public license as published by the free software foundation either version 3": "lgpl-3.0",
    "mozilla public license v 2 0": "mpl-2.0",
}
NOTICES += [(label, wording, wording) for wording, label in VERSIONS.items()]
#: How many of a notice's indexed words must agree on its place, and the least percentage of its words found there.
AGREEING, LEAST_PERCENT = 2, 80

#: Words are runs of ASCII letters and digits and of non-ASCII characters.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def document_frequencies(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> Counter:
    """How many documents hold each word of the vocabulary; what returns is no longer than the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(vocabulary.intersection(words_of(value.as_py())))
        yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "docs"])

    rows = docs.select(text).mapInArrow(count, "word binary, docs bigint").groupBy("word").agg(F.sum("docs").alias("docs")).collect()
    return Counter({bytes(r[0]): r[1] for r in rows})


def in_order(notice: list[bytes], words: list[bytes], shift: int, most: int) -> tuple[int, int | None]:
    """How many of the notice's words stand in order in ``words``, each at most ``most`` places off ``shift``, and where the notice then starts."""
    below: list[tuple[int, int]] = [(0, 0)] * (len(words) + 1)
    for i in range(len(notice) - 1, -1, -1):
        row = [(0, 0)] * (len(words) + 1)
        for j in range(len(words) - 1, -1, -1):
            row[j] = max(below[j], row[j + 1])
            if notice[i] == words[j] and abs(j - i - shift) <= most:
                row[j] = max(row[j], (below[j + 1][0] + 1, j - i))
        below = row
    found, start = below[0]
    return found, start if found else None


class NoticeIndex:
    """Postings (notice, position) of each notice's rarest words."""

    def __init__(self, notices: list[tuple[str, str, str]], phrases: dict[str, str], frequency: Counter):
        rarest = lambda words: sorted(range(len(words)), key=lambda i: (frequency[words[i]], -len(words[i]), i))
        self.entries, self.postings = [], defaultdict(list)
        for exact, label, notice, key in [*((True, v, k, k) for k, v in phrases.items()), *((False, *n) for n in notices)]:
            words, key = notice.encode().split(), key.encode().split()
            if not all(frequency[w] for w in key):
                continue  # The key phrase stands nowhere.
            at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            # Every place of a phrase holds its rarest word. Of a notice some words may be missing, and enough others must be left to agree;
            # a word that no document has could never do so.
            missing = 0 if exact else len(words) * (100 - LEAST_PERCENT) // 100
            chosen = [i for i in rarest(words) if frequency[words[i]]][: 1 if exact else missing + AGREEING]
            if not exact and not any(at <= i < at + len(key) for i in chosen):
                # The key phrase always stands whole, so its rarest word tells its place.
                chosen.append(at + rarest(key)[0])
            for i in chosen:
                self.postings[words[i]].append((len(self.entries), i))
            self.entries.append((exact, label, words, at, key, min(AGREEING, len(chosen)) if not exact else 1, missing))

    def scan(self, words: list[bytes]) -> list[tuple[bool, str, int, float]]:
        """(phrase?, label, first word, share of the notice's words in order) of everything found, by place."""
        votes = Counter((entry, i - at) for i, w in enumerate(words) if w in self.postings for entry, at in self.postings[w])
        found = []
        for entry, start in votes:
            exact, label, notice, at, key, needed, most = self.entries[entry]
            first, end = start + at, start + at + len(key)
            if first < 0 or words[first:end] != key:
                continue
            # Words left out or put in move what stands before or after the key phrase.
            if sum(votes.get((entry, start + d), 0) for d in range(-most, most + 1)) < needed:
                continue
            low = max(0, start - most)
            before, place = in_order(notice[:at], words[low:first], start - low, most)
            after, _ = in_order(notice[at + len(key) :], words[end : end + len(notice) - at - len(key) + most], 0, most)
            standing = before + len(key) + after
            if standing * 100 >= LEAST_PERCENT * len(notice):
                found.append((exact, label, max(0, start if place is None else low + place), standing / len(notice)))
        return sorted(found, key=lambda f: (f[2], f[1], not f[0]))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``n_words``, ``matches``) of every row; a null or empty text has no words and no matches.

    ``matches`` lists ``exact`` (a phrase of ``phrases``, else a notice),
    ``label``, ``start`` (first word, from 0) and ``share`` (of the notice's
    words that stand in order). Which words are rare is counted over all documents.
    """
    vocabulary = frozenset(w for n in [*phrases, *(n[1] for n in notices)] for w in n.encode().split())
    index = NoticeIndex(notices, phrases, document_frequencies(docs, vocabulary, text))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("exact", pa.bool_()), ("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))
        for batch in batches:
            sizes, matches = [], []
            for value in batch.column(1):
                words = words_of(value.as_py())
                sizes.append(len(words))
                matches.append([dict(zip(("exact", "label", "start", "share"), m)) for m in index.scan(words)])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(matches, kind)], ["key", "n_words", "matches"])

    schema = f"key {docs.schema[key].dataType.simpleString()}, n_words bigint, matches array<struct<exact:boolean,label:string,start:bigint,share:double>>"
    return docs.select(key, text).mapInArrow(scan, schema).withColumnRenamed("key", key)


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Licence labels of every document, with the places of the licence names in it."""
    found = scan_licenses(spark.read.parquet(f"{source}/documents.parquet"))
    named = F.filter("matches", lambda m: m["exact"])
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["start"])).alias("first_word"), F.array_max(F.transform(named, lambda m: m["start"])).alias("last_word"),
        labels(named).alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"), "matches",
    )
