"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "anchor blob component count fingerprint hash host ids kept length n_rows n_words node offset"
    " part row score spans start toxic words _place _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ONE",
    "Été à Noël 😀 \x00 \x1c \x85 İ K ß",
    "été à noël 😀 \x00 \x1c \x85 İ K ß",
    "la " * 700,
    "x" * 3000,
]


def make_random_text(seed, n_words, vocab_size=5000):
    """Generate `n_words` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Return `text` with `n_edits` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, **columns):
    """Create a DataFrame from (doc_id, text) pairs, with extra `columns` given as lists."""
    rows = list(rows)
    base_columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns)).repartition(3)


def awkward(spark, texts=()):
    """Return a DataFrame of `texts` plus edge cases, and the expected text for each ID.

    The edge cases cover null, empty and very long texts, extreme and null IDs, duplicate rows,
    an ID with two different texts, and conflicting column names.
    """
    long_text = make_random_text("long", 70_000)
    texts_by_id = dict(enumerate([*texts, *EDGE_CASE_TEXTS, long_text]))
    texts_by_id |= {-(2**63): long_text[-900:], 2**63 - 1: "the greater of two texts"}
    rows = [
        *texts_by_id.items(),
        *list(texts_by_id.items())[:5],
        (None, long_text[:900]),
    ]
    rows.append((2**63 - 1, "a lesser text"))
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "source"], [None, *["x"] * (len(rows) - 1)]
    )
    return documents(spark, rows, **extra_columns), {
        doc_id: text or "" for doc_id, text in texts_by_id.items()
    }


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
