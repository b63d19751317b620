"""Load the audit's ten input tables from a folder, a catalog or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelproof.concurrency import parallel_map
from parcelproof.sources.folders import Folder
from parcelproof.sources.schemas import INPUT_TABLES, conform_to_schema
from parcelproof.sources.tables import StoredTable

# Validated schemas, cached by file fingerprint because schema inference triggers a Spark job.
_VALIDATED_SCHEMAS: dict[str, StructType] = {}


class Inputs:
    """Input tables by name, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @classmethod
    def from_folder(cls, spark: SparkSession, location: str) -> Inputs:
        """Load tables stored as ``<name>.parquet``, or written to ``<name>`` by the loading jobs.

        Existing tables are validated eagerly against their declared schemas; a missing column or
        incompatible type raises ``SchemaError``. A missing table fails only when accessed.
        """
        folder = Folder(spark, location)
        versioned_tables = [
            table for table in INPUT_TABLES if folder.has(f"{table}/_versions")
        ]
        parquet_tables = [
            t
            for t in INPUT_TABLES
            if t not in versioned_tables and folder.has(f"{t}.parquet")
        ]
        fingerprints = {
            table: folder.file_stamp(f"{table}.parquet") for table in parquet_tables
        }

        def open_table(table: str) -> DataFrame:
            path = f"{folder.location}/{table}"
            fingerprint = fingerprints.get(table)
            if table in versioned_tables:
                return conform_to_schema(StoredTable(spark, path).read(), table)
            reader = (
                spark.read.schema(_VALIDATED_SCHEMAS[fingerprint])
                if fingerprint in _VALIDATED_SCHEMAS
                else spark.read
            )
            raw_df = reader.parquet(f"{path}.parquet")
            conformed_df = conform_to_schema(raw_df, table)
            if fingerprint:
                _VALIDATED_SCHEMAS[fingerprint] = raw_df.schema
            return conformed_df

        inputs = cls(open_table)
        unvalidated_tables = [
            table
            for table in parquet_tables
            if fingerprints[table] not in _VALIDATED_SCHEMAS
        ]
        parallel_map(spark, inputs.__getitem__, versioned_tables + unvalidated_tables)
        return inputs

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        schema: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> Inputs:
        """Load a catalog schema's tables or views, using ``name_overrides`` where names differ."""
        name_overrides = name_overrides or {}
        return cls(
            lambda table: conform_to_schema(
                spark.table(f"{schema}.{name_overrides.get(table, table)}"), table
            )
        )

    @classmethod
    def from_frames(cls, tables: Mapping[str, DataFrame]) -> Inputs:
        """Create inputs from existing DataFrames."""
        return cls(lambda table: conform_to_schema(tables[table], table))

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Inputs:
        """Return a copy with some tables overridden by DataFrames of the same schema."""
        return Inputs(
            lambda table: overrides[table] if table in overrides else self[table]
        )


# A query's input source: a folder path or an ``Inputs`` instance.
Source = str | Inputs
