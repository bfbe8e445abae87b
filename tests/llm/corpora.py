"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé ñi ßo".split()

# Edge cases that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One\u00a0two\u2003three",
    "\n\nline\r\n\r\n  indented\n",
    "😀 naïve 𝔘nicode e\u0301 中文 \x00 \x1c\x85 İß",
    "it's  they'll   <|endoftext|> 12,345.67 ...!!!",
    "z" * 5000,
    "ha " * 3000,
]


def random_words(seed, count):
    """Return ``count`` random words. Different seeds produce different sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def apply_random_edits(text, seed, num_edits):
    """Return the text with randomly chosen words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], ["the"], [words[pos]] * 2, random_words(rng.random(), 1)]
        )
    return " ".join(words)


def table(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame with sequential IDs starting at zero."""
    return table(spark, enumerate(texts), num_partitions)


def collect_sorted_by_id(df):
    """Collect the rows sorted by ``doc_id``, asserting that the IDs are unique."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    assert len({row.doc_id for row in rows}) == len(rows)
    return rows
