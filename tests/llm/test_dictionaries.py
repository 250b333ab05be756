"""Dictionaries hold pieces from all over the training texts."""

import re

from shelfline.llm.compression_quality import DICTIONARY_BYTES, build_dictionary


def test_pieces_come_from_all_texts_and_places():
    texts = ["".join(f"<{i:04}:{part:03}>" for part in range(1000)) for i in range(1500)]
    found = [tuple(map(int, x)) for x in re.findall(rb"<(\d{4}):(\d{3})>", build_dictionary(texts))]
    for place, whole in ((0, 1500), (1, 1000)):
        assert {10 * x[place] // whole for x in found} == set(range(10))
    assert len(build_dictionary(texts)) <= DICTIONARY_BYTES


def test_few_or_short_texts():
    assert build_dictionary([]) == build_dictionary([""]) == b""
    assert build_dictionary(["short", "", "texts"]) == b"shorttexts"
