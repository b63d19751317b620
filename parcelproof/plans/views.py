"""SQL views over the staging and intermediate relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelproof.audit.relations import LAYERS, Audit
from parcelproof.functions import literal, stack, summarize

VIEWS = {name: layer for layer in ("staging", "intermediate") for name in LAYERS[layer]}


def publish_views(audit: Audit, prefix: str = "") -> None:
    """Register each relation as a session-scoped temporary view. No data is copied."""
    for name in VIEWS:
        audit.relation(name).createOrReplaceTempView(prefix + name)


def describe_views(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Query each published view for its row, distinct tracking ID and column counts."""

    def describe_view(name: str, layer: str) -> DataFrame:
        view_df = spark.table(prefix + name)
        return summarize(
            view_df,
            [],
            view_name=literal(name),
            layer=literal(layer),
            row_count="count(*)",
            tracking_id_count="count(DISTINCT tracking_id)",
            column_count=literal(len(view_df.columns)),
        )

    return stack(describe_view(name, layer) for name, layer in VIEWS.items())
