"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string
import zlib

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closebook.definitions import definition
from closebook.sources.scratch import materialize
from tests.support import Rows, shared_tables_dir

Docs = list[tuple[int | None, str | None]]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "É é 🧾 non breaking space \x00 \x1c\x85 é",
    "\n\nsame line\r\nsame line\r\n \n \nsame line",
    "x" * 3000,
    "again " * 300,
    "it's <|endoftext|> 12.5% #1 <b>&",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(_LOWER))


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from a large vocabulary with a few high-frequency words."""
    syllables = ["ka", "lo", "mi", "ré", "su", "ta", "ven", "o"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word deletions, insertions and substitutions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def assign_doc_ids(texts: list[str | None], seed: int = 0) -> Docs:
    """Assign each text a unique random id, independent of input order."""
    return list(
        zip(random.Random(seed).sample(range(-50, 20 * len(texts)), len(texts)), texts)
    )


def create_stored_df(
    spark: SparkSession, rows: list[tuple], schema="doc_id bigint, text string"
) -> DataFrame:
    """Materialize the rows as a DataFrame backed by multiple files."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = empty_df.limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(empty_df.columns, row)) for row in rows], arrow_schema
    )
    return materialize(spark.createDataFrame(table).repartition(3))


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal and output columns."""
    common_names = (
        "row",
        "doc_rank",
        "text_hash",
        "block",
        "digest",
        "start",
        "size",
        "a.b",
    )
    return docs.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in (*common_names, *names))
    )


def load_generated_docs(scale: str = "sf0.001") -> Docs:
    return duckdb.sql(
        f"SELECT doc_id, text FROM '{shared_tables_dir(scale)}/documents.parquet'"
    ).fetchall()


def run_reference_query(name: str, scale: str = "sf0.01") -> Rows:
    """Run a SQL definition in DuckDB against the generated documents and pages."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{shared_tables_dir(scale)}/{table}.parquet'"
            )
        result = connection.sql(definition(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
