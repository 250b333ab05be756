"""Long addresses and values are masked to their end."""

import hashlib
import os
import re
import time

from shelfline.llm import credentials


def test_long_links_and_identifiers_are_masked_whole(spark):
    # Made-up links and credentials, only for this test.
    link = "https://files.example.com/data?" + "part=abc&" * 38 + "sig=a%2Fb+c~d"
    user = "user: " + "name." * 40
    rows = [(1, f"see {link} password: 12345678 end"), (2, f"{user} password: 12345678 end"), (3, f"see {link} end")]
    assert len(link) > 380
    masked = credentials.mask_credentials(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: "see [secret] [secret] end", 2: "[secret] [secret] end", 3: rows[2][1]}


def test_strong_kinds_equal_a_plain_scan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    patterns = {"assign": (credentials.ASSIGN, 1, 8), "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    want = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, r.text or "") if len(m.group(group)) >= least]
        want[r.doc_id] = hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()
    assert {r.doc_id: r.base_sha256 for r in credentials.credentials_job(spark, folder).collect()} == want


def test_a_text_with_very_many_values(spark):
    # Made-up values, only for this test.
    value = "0123456789abcdef" * 2
    docs = spark.createDataFrame([(1, f"{value} " * 20_000)], "doc_id long, text string")
    start = time.monotonic()
    assert credentials.credential_report(docs).first().n_hex == 20_000
    assert time.monotonic() - start < 20


def test_masking_very_many_values(spark):
    # Made-up values, only for this test.
    value = "0123456789abcdef" * 2
    text = "".join(f"é{i} {value} " for i in range(20_000))
    docs = spark.createDataFrame([(1, text + "end"), (2, f"token={value} {value}")], "doc_id long, text string")
    start = time.monotonic()
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(docs).collect()}
    assert masked == {1: text.replace(value, "[secret]") + "end", 2: "[secret] [secret]"}
    assert time.monotonic() - start < 20
