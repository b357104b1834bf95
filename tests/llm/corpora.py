"""Small test corpora and helpers. All text is synthetic, and malformed text is intentional."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ba", "ko", "ri", "tum", "se", "lan", "pi", "do", "mer", "vu", "ça", "ñe")


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (-7, "One\tword\x0bper\x0cgap\r\nand UPPER Case, ÀÉ too"),
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "solo"),
    (5, "12 345 !!! ?\u0301"),
    (6, "it's 'twas   we'll go 你好，世界 🙂 é \x00 <|endoftext|> end "),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (7, generate_text(8, 60)),
    (8, generate_text(7, 60)),
    (None, generate_text(8, 60)),
    (None, generate_text(9, 60)),
    (None, None),
    (2**62, generate_text(10, 30_000)),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    rows, columns = list(rows), [field.split()[0] for field in schema.split(",")]
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Add the given string columns, plus some whose names collide with the operators' temporary columns."""
    return docs.withColumns(
        {
            name: F.lit("own")
            for name in (*columns, "version", "label", "count", "row", "bucket")
        }
    )


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
