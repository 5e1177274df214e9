"""Small tables for the text operators, made up for these tests."""

from __future__ import annotations

import random

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, id STRING, key INT, keep_id STRING, component INT"
EXTRA = (None, "web", "other", 7, None, 3)


def prose(seed: int, words: int = 120) -> str:
    """Sentences of invented words."""
    rng = random.Random(seed)
    parts = ["".join(rng.choices("abdegiklmnorstu", k=rng.randint(3, 8))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if n % 11 == 10 else w for n, w in enumerate(parts))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULL, empty and blank texts, letter cases, repeated rows, a long text and a row without an id."""
    long = "\n".join(prose(n, 300) for n in range(500, 540))
    return [(1, None), (2, ""), (3, " \n "), (4, "Word"), (5, "wORD"), (6, prose(1)), (7, prose(1).upper()), (8, prose(2)),
            (8, prose(2)), (9, long), (10, "É é"), (11, "é É"), (None, prose(1)), (12, prose(3) + "\n" + prose(4)),
            (13, prose(4)), (14, "x" * 5000)]


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, *EXTRA) for i, t in rows], COLUMNS)


def with_ids(rows):
    return [(i, t or "") for i, t in rows if i is not None]
