"""Synthetic test corpora and brute-force reference implementations."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starmart.session import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "kal ven tor sik hav uld bry ost nja ekk".split(),
    "south": "mia lo ce ra zu pé dio gua ñe sa".split(),
    "east": "ща ко ми дру зе ля ны во чи ту".split(),
}

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """id size count key row rank length content cell block kept keep_id component_id
    copies copy start ids shard slot group score guess digest license site tree a.b""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_documents() -> list[tuple]:
    """Build document rows with nulls in every column, empty and long texts, ties and duplicates."""
    rng = random.Random(11)
    base_text = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            "12 + 34",
            "kalven",
            "KALVEN",
            "a b \U0001f600\0",
            "x" * 70_000,
        ),
        *(
            base_text,
            base_text,
            base_text.replace(" ", "  "),
            long_text,
            long_text + " tor",
            f"\n{long_text}",
        ),
        *(generate_text(rng, 40, language) for language in list(SYLLABLES) * 6),
    ]
    languages = [None, *["north"] * 13, *list(SYLLABLES) * 6]
    rows = [
        (
            doc_id,
            text,
            language,
            (None, "", "web")[doc_id % 3],
            len(text) if text else None,
        )
        for doc_id, (text, language) in enumerate(zip(texts, languages), -2)
    ]
    return [*rows, rows[8], rows[8], (None, base_text, None, None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def assert_equals_sql(
    result_df: DataFrame, sql: str, data_dir: str, table: str
) -> None:
    path = Path(data_dir, f"{table}.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
