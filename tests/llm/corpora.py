"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row digest run score label node key slot shard word listed block place version".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "an",
        "or",
        "vi",
        "ne",
        "pa",
        "di",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words) + "."


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "oNE"),
    (6, "Ünï çode 漢字 👩‍👩‍👧 \x00 ▁ <|endoftext|> İ"),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (-8, generate_text(7, 40)),
    (None, "no id"),
    (9, generate_text(9, 30_000)),
    (2**62, "z" * 20_000),
]


def create_documents_df(spark: SparkSession, data, partitions: int = 3) -> DataFrame:
    """Create a repartitioned ``(doc_id, text)`` DataFrame, adding columns that test name collisions."""
    docs = create_df(spark, "doc_id long, text string", data).repartition(partitions)
    return docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def usable(data) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string."""
    return [(doc_id, text or "") for doc_id, text in data if doc_id is not None]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as tuples, without using Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
