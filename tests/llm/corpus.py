"""Helpers for building small test corpora. All words and sentences are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelproof.plain_sql import build_standalone_sql

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï 📦 çode here",
    "x" * 70_000,
    "nul\x00byte",
]

_SYLLABLES = "ba ke di lo mu na pe ri so tu ve wa".split()


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("decoy") for name in names.split()})


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    lengths = (rng.randint(3, 14) for _ in range(num_sentences))
    return " ".join(
        f"{' '.join(words(rng, length)).capitalize()}." for length in lengths
    )


def run_reference_sql(name: str, **tables: pa.Table) -> pa.Table:
    """Run the named standalone SQL query against the given tables in DuckDB."""
    connection = duckdb.connect()
    for table_name, table in tables.items():
        connection.register(table_name, table)
    return connection.sql(build_standalone_sql(name)).to_arrow_table()


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop"):
        assert node not in plan
