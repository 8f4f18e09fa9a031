"""Helpers for building small DataFrames of synthetic text."""

import re

import numpy as np
from pyspark.sql import DataFrame

from conclave.runtime.workspace import create_small_dataframe

SYLLABLES = "ka lo mi ne su ra ti vo pe du ña rö".split()
# Column names that operators also use internally.
CONFLICTING_COLUMNS = "words count size kind block spans ids set_id kept notice token verdict host score answer part".split()


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words with a skewed frequency distribution: a few are common and most are rare."""
    rng = np.random.default_rng(seed)
    return [
        "".join(rng.choice(SYLLABLES, size))
        for size in rng.choice([1, 1, 2, 3, 4, 4], length)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "NULL::int AS `odd.name`",
    )


def documents(rows) -> DataFrame:
    """Build a DataFrame from (id, text) pairs or an id-to-text dict, adding columns with conflicting names."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return with_conflicting_columns(
        create_small_dataframe("doc_id long, text string", rows).coalesce(2)
    )


def make_edge_case_texts(first_id: int = 9000) -> dict[int, str | None]:
    """Return null, empty, whitespace-only, special-character and very long texts, keyed by id."""
    texts = [
        None,
        "",
        " \t\n\r\v\f",
        "One",
        "a\0b\u00a0c \U0001f600 İstanbul ẞ 漢字\r\nend ",
        "x" * 20_000,
    ]
    return dict(enumerate([*texts, " ".join(generate_words(99, 15_000))], first_id))


def with_null_and_duplicate_ids(texts: dict) -> list[tuple]:
    """Return the rows plus three that should be dropped: a null id, an exact duplicate and a duplicate id with null text."""
    rows = list(texts.items())
    return [*rows, (None, "a row without an id"), rows[0], (rows[1][0], None)]


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
