"""Small test corpora. All text here, including the toxic and low-quality samples, is synthetic."""

import random
import re
import string

import pyarrow as pa

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
INSULTS = ["numbskull", "oaf", "dunderhead", "nitwit"]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "rank",
    "count",
    "content",
    "draw",
    "block",
    "bits",
    "canonical",
    "bucket",
    "parent",
    "component",
    "ids",
    "length",
    "kept",
    "SCORE",
    "shard",
    "host",
    "_rank",
    "_slice",
    "_file",
    "_group",
    "a.b `c`",
]

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n_words):
    """Generate multiline prose from random nonsense words. Different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]
    separators = rng.choices([" ", ". ", ".\n"], [40, 2, 1], k=n_words - 1) + ["."]
    return "".join(word + separator for word, separator in zip(words, separators))


def make_toxic_text(seed, n_words):
    """Generate prose in which roughly one word in thirty is an insult."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for _ in range(2 + n_words // 30):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def menu(seed, n_words):
    """Generate navigation menu boilerplate: lines of pipe-separated links rather than sentences."""
    return prose(seed, n_words).replace(" ", " | ").replace(".", "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text):
    words = split_words((text or "").translate(_TO_LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def make_edge_case_rows():
    """Return rows with nulls in each column, empty, blank, unspaced and very long texts, and duplicate texts and rows."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r ", None),
        (4, "One", "b"),
        (5, "ONE\n", "b"),
        (6, "É é\u00a0x 😀 e\u0301 \x00 \x1c <|endoftext|> İ\r\n\r\nß", "é"),
        (7, prose(7, 120), "a"),
        (7, prose(7, 120), "a"),
        (8, prose(7, 120), None),
        (9, prose(9, 60_000), "b"),
        (10, "x" * 20_000, "Z"),
        (None, prose(11, 80), "a"),
        (None, None, None),
        (-(2**62), prose(12, 70), "b"),
        (2**62, prose(13, 70), ""),
    ]


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, n_partitions=3):
    """Create a DataFrame from rows, spread over several partitions."""
    empty_df = spark.createDataFrame([], schema)
    if not rows:
        return empty_df.limit(0)
    table = pa.table(dict(zip(empty_df.columns, map(list, zip(*rows)))))
    return spark.createDataFrame(table, schema).repartition(n_partitions)
