"""Iterative, sampled and text-based NC analytics against brute-force versions."""

import math
import random
import re
import unicodedata

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from oracle import assert_same_rows, data_dir
from qualimetry.plans import entities
from qualimetry.plans.facts import fact_nonconformities
from qualimetry.sources.erp import ErpSource


def _trim(values):
    kept, passes = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        nxt = [x for x in kept if abs(x - m) <= 3 * s]
        if len(nxt) == len(kept):
            return kept, passes
        kept, passes = nxt, passes + 1


def _words(text):
    return set(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text).casefold()))


def test_entity_groups_match_union_find(spark):
    folder = data_dir("odd")
    rows = ErpSource(spark, folder).company("customers").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        find(r.customer_id)
        keys = []
        if r.tax_id is not None and r.tax_id.strip():
            keys.append(("t", r.tax_id.strip()))
        if r.customer_name is not None:
            n = " ".join(unicodedata.normalize("NFC", r.customer_name).casefold().split())
            keys.append(("n", n))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.customer_id)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.customer_id
    comp = {}
    for node in parent:
        comp.setdefault(find(node), []).append(node)
    want = {n: (min(m), len(m)) for m in comp.values() for n in m}
    got = {r.customer_id: (r.group_id, r.group_size) for r in entities.customer_entity_groups(spark, folder).collect()}
    assert got == want
