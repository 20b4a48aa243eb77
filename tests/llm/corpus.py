"""Helpers for building small test corpora. All text is synthetic."""

from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "é",
    "a b c\x1cd\x85e",
    "\x00",
    "日本語のテキスト 🙂🙂",
    " x  y\n\nz ",
]

_SYLLABLES = [
    "ba",
    "ne",
    "ri",
    "to",
    "lu",
    "sha",
    "ment",
    "or",
    "ék",
    "in",
    "de",
    "qua",
]


def random_words(seed, num_words):
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(seed, num_words):
    return " ".join(random_words(seed, num_words))


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def vectors(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def with_conflicting_columns(df, *names):
    """Add the given columns, plus two whose names need escaping. Each column holds its own name as a literal."""
    return df.select("*", *(lit(name).alias(name) for name in (*names, "a.b", "c`d")))


def assert_columns_preserved(rows, *names):
    assert all(row[name] == name for row in rows for name in (*names, "a.b", "c`d"))


@contextmanager
def plans_run(spark):
    """Capture the physical plan of every DataFrame that is checkpointed or collected to Arrow inside the block."""
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
            )
        yield plans
