"""Counts of subset survivors against applying every order of filters to every document."""

import os
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from shelfline.llm import filter_audit


def by_hand(documents, labels):
    """Apply every order of filters to the documents of every part."""
    good = {r.doc_id for r in labels if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels if r.toxic == 1 and r.doc_id is not None}
    least = {}
    for d in documents:
        if d.doc_id is not None:
            least[d.text or ""] = min(least.get(d.text or "", d.doc_id), d.doc_id)
    parts = defaultdict(list)
    for d in documents:
        text = d.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": d.doc_id is not None and least[text] < d.doc_id}
        parts[d.lang or ""].append(({f for f, failed in fails.items() if failed}, d.doc_id in good, d.doc_id in toxic))
    rows, shapley = [], defaultdict(int)
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[part, f] += len(out)
                rows.append((part, "".join(order), step, len(left), len(out), sum(f in d[0] for d in docs) - len(out),
                             sum(d[0] == {f} for d in docs), sum(d[1] for d in out), sum(d[2] for d in out)))
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_applied_filters(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    read = lambda t: spark.read.parquet(f"{tables}/{t}.parquet").collect()
    got = [tuple(r) for r in filter_audit.filter_audit_job(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(read("documents"), read("labels"))


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, long, "en"), (2, long, "en"), (2, long, "en"), (None, long, None), (1, long, "en"), (3, None, ""), (4, "", "x"),
            (5, "A|B", "x"), (None, None, None)] * 2
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, fails int")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1), (5, 0, 1)], "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in filter_audit.audit_filters(documents, labels).collect()]
    assert len(got) == 1800 and set(got) == by_hand(documents.collect(), labels.collect())
    assert filter_audit.audit_filters(documents.limit(0), labels.limit(0)).count() == 0


def test_carry_save_counts():
    for n in (0, 1, 2, 3, 4, 1000, 4097):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.positional_popcount(words).tolist() == [int((words >> s & 1).sum()) for s in range(32)]
