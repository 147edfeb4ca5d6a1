"""Helpers for the corpus tests. All text here is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_lanes _range _salt block component_id content copies copy doc doc_key fingerprint fold group ids key leaf "
    "n_words notices payload place position root row score shard Size spans start target toxic unit uses"
).split()


def random_text(rng: Random, num_words: int) -> str:
    """Generate a text of `num_words` random pseudo-words."""
    syllables = ["ka", "lo", "mi", "ne", "ru", "ta", "vé", "zo", "shi", "pü"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column; blank, very long and unusual texts; and duplicate rows and IDs."""
    rng = Random(7)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 40_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "one two three",
            "ONE  two\tthree",
            "\x00\x1f nul",
            "a b c\x85d",
        ),
        *(
            "漢字 😀 é İSTANBUL ΟΔΟΣ it's 1,234.5 <|endoftext|>",
            "x" * 9000,
            "x" * 8000,
            "ab " * 3000,
        ),
        *(
            passage,
            passage,
            f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}",
            long_text,
            long_text[5000:200_000],
        ),
    ]
    rows = [
        {"doc_id": 10_000 + index, "text": text, "source": "odd"}
        for index, text in enumerate(texts)
    ]
    duplicate = {"doc_id": 20_000, "text": random_text(rng, 60), "source": "é"}
    rows += [
        duplicate,
        duplicate,
        {**duplicate, "text": random_text(rng, 30)},
        {"doc_id": -5, "text": passage[:200]},
    ]
    rows += [
        {"text": passage},
        {"text": random_text(rng, 40)},
        {},
        {"doc_id": 2**62, "text": passage, "source": ""},
    ]
    return [
        dict.fromkeys(["doc_id", "text", "lang", "source", "n_chars"]) | row
        for row in rows
    ]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMNS` that `df` lacks, then repartition."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    ).repartition(3)


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. `edges` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for row in components[dst]:
                components[row] = components[src]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
