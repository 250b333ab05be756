"""The join of similar names against comparing all pairs."""

import random

import pytest

from shelfline.operators.names import similar_forms
from shelfline.plans import duplicates


def one_error(a, b):
    if a == b:
        return False
    if len(a) == len(b):
        d = [i for i in range(len(a)) if a[i] != b[i]]
        return len(d) == 1 or (len(d) == 2 and d[1] == d[0] + 1 and a[d[0]] == b[d[1]] and a[d[1]] == b[d[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def alike(a, b):
    digits = lambda s: [c for c in s if c in "0123456789"]
    return a == b or (min(len(a), len(b)) >= 8 and digits(a) == digits(b) and one_error(a, b))


def test_all_pairs_one_error_apart_are_found(spark):
    draw, forms = random.Random(2), set()
    for _ in range(60):
        word = "".join(draw.choice("abcd1é") for _ in range(draw.randint(6, 14)))
        forms.add(word)
        for _ in range(6):
            i, c = draw.randrange(len(word) - 1), draw.choice("abcd1é")
            forms.add(draw.choice([word[:i] + c + word[i:], word[:i] + word[i + 1:], word[:i] + c + word[i + 1:], word[:i] + word[i + 1] + word[i] + word[i + 2:], word + c]))
    got = {frozenset(r) for r in similar_forms(spark.createDataFrame([(f,) for f in forms], "form string")).collect()}
    want = {frozenset((a, b)) for a in forms for b in forms if a < b and alike(a, b)}
    assert got == want and len(want) > 100


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_match_comparing_all_products(spark, request, folder):
    tables = request.getfixturevalue(folder)
    names = {}
    for r in spark.read.parquet(f"{tables}/products.parquet").collect():
        if r.product_id is not None and r.product_name is not None:
            form = "".join(c for c in r.product_name.lower() if c not in " \t\n\r")
            if form:
                names.setdefault(form, set()).add(r.product_id)
    group = {i: i for ids in names.values() for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    def link(ids):
        low = min(map(root, ids))
        for i in list(ids):
            group[root(i)] = low

    by_length = {}
    for f, ids in names.items():
        link(ids)
        by_length.setdefault(len(f), []).append(f)
    for n, forms in by_length.items():
        for i, a in enumerate(forms):
            for b in [*forms[i + 1:], *by_length.get(n + 1, ())]:
                if len(a) >= 8 and sum(map(str.__eq__, a[:4], b[:4])) + sum(map(str.__eq__, a[-4:], b[-4:])) >= 3 and alike(a, b):
                    link(names[a] | names[b])
    sizes = {}
    for i in group:
        sizes[root(i)] = sizes.get(root(i), 0) + 1
    want = {(i, root(i)) for i in group if sizes[root(i)] > 1}
    assert {tuple(r) for r in duplicates.duplicate_products_job(spark, tables).collect()} == want
