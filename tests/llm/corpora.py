"""Small document datasets for tests. All text is synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """carried row_key text_key lot node component bucket tile slice place position
    words is_null dropped shard hash count features label copies sample odd.name""".split()


def generate_text(num_words: int, seed: int, line_every: int = 0) -> str:
    """Generate random words. Texts from different seeds have no long substring in common."""
    rng = random.Random(seed)
    alphabet = string.ascii_lowercase + "éß"
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if line_every and position % line_every == 0 else " ")
        for position, word in enumerate(words, 1)
    ).strip()


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with a placeholder."""
    words = text.split(" ")
    return " ".join(
        f"x{sum(positions)}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-3, ""),
    (-2, None),
    (None, None),
    (None, generate_text(40, 1)),
    (1, generate_text(40, 1)),
    (2, generate_text(30, 2)),
    (2, generate_text(30, 2)),
    (2, generate_text(30, 3)),
    (3, " \t\r\n\n "),
    (4, "Ünï 文字 \U0001f600 \x00 İ\u00a0 ▁ <|endoftext|> don't  stop.\n\nEnd, "),
    (5, "a" * 3000),
    (2**62, generate_text(40_000, 4, line_every=50) + " " + generate_text(30, 2)),
]


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a multi-partition document DataFrame with extra null columns to test name collisions."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    return docs.withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit(None).cast("string"))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
