"""Small synthetic corpora for testing the corpus operators."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = "ba de ki lo mu na pé ri so tü va ze".split()


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text, seed, n_changes):
    """Return the text with ``n_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows with null, blank, tiny, very long and non-Latin texts, a duplicate row, a duplicate ID and a null ID."""
    duplicate_row = (9005, generate_text("repeated", 70))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c \n"),
        (9003, "one"),
        (9004, "\n".join(generate_text(f"long {line}", 200) for line in range(150))),
        duplicate_row,
        duplicate_row,
        (9006, generate_text("shared id", 60)),
        (9006, generate_text("same shared id", 60)),
        (None, generate_text("no id", 60)),
        (-9007, "😀 naïve café  中文 <|endoftext|> it's\r\n\n\x00\x1c Ⅷ İ  x \n"),
    ]


def documents(spark, rows, extra_columns=()):
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra string columns to test name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *[f"`{name}` string" for name in extra_columns]]
    )
    return spark.createDataFrame(
        [(*row, *["extra"] * len(extra_columns)) for row in rows], schema
    ).coalesce(3)


def to_sorted_tuples(rows):
    """Convert rows to a sorted list of tuples for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)
