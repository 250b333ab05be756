import random

from shelfline.llm import decontamination


def distance_within(item: str, text: str) -> int:
    """Least edit distance of the item to any part of the text, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_search_in_blocks_equals_comparing_all(spark):
    """Random items are hidden in random texts with a few edits, some of them one too many."""
    draw = random.Random(5)

    def letters(n: int) -> str:
        return "".join(draw.choice("abcdefgh") for _ in range(n))

    items = {i: letters(draw.choice([15, 40, 60, 85])) for i in range(12)} | {12: "abcabcabc" * 5}
    texts = {}
    for d in range(60):
        item = list(items[d % 13])
        for _ in range(draw.randrange(len(item) // 20 + 2)):
            at = draw.randrange(len(item))
            item[at:at + draw.randrange(2)] = letters(draw.randrange(2))
        texts[d] = letters(draw.randrange(80)) + "".join(item) + letters(draw.randrange(80))
    expected = {(d, i, n) for d, text in texts.items() for i, item in items.items()
                if (n := distance_within(item, text)) <= len(item) // decontamination.EDITS_PER_CHARS}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for block_chars in (200, 1_000_000):
        found = decontamination.find_leaks(docs, benchmark, block_chars=block_chars).collect()
        assert len(found) == len(expected) and {(r.doc_id, r.item_id, r.distance) for r in found} == expected
