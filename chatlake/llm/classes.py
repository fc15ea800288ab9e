"""Deduplicate exact copies before pairwise comparison, then assign every row to a cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from chatlake.llm.tables import (
    join_aggregate,
    input_column,
    prefix_input_columns,
    store,
    restore_input_columns,
)
from chatlake.operators.graphs import connected_components


def deduplicate_by_digest(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize one ``node`` per ``digest``, with its row count (``copies``) and minimum ``id``."""
    extra_aggs = [first(name).alias(name) for name in extra_columns]
    items = df.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies"), *extra_aggs
    )
    return store(items.withColumn("node", monotonically_increasing_id()))


def cluster_linked_items(items: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster representative (``first``) for each item with a duplicate or a link."""
    nodes = store(
        links.groupBy("node").agg(
            F.sum("n_links").alias("n_links"), collect_set("root").alias("roots")
        )
    )
    # Components are already resolved within each tile, so only merge the roots of nodes that span multiple tiles.
    nodes = nodes.withColumn("root", array_min("roots"))
    components = connected_components(
        nodes.select(col("root").alias("a"), explode("roots").alias("b"))
    )
    linked = nodes.join(components.withColumnRenamed("node", "root"), "root", "left")
    members = items.join(linked, "node", "left").select(
        "digest",
        "id",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component", "root", "node").alias("component"),
    )
    members = store(members.filter("n_links > 0"))
    representative = F.min(
        struct(isnull("id").alias("without_id"), "id", "digest")
    ).alias("first")
    return join_aggregate(
        members, members.groupBy("component").agg(representative), ["component"]
    ).select("digest", "n_links", "first")


def with_clusters(
    df: DataFrame, id_column: str, digest: Column, clusters: DataFrame
) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``kept`` by joining the :func:`cluster_linked_items` output on digest."""
    row_id = input_column(id_column).cast("bigint")
    is_representative = row_id.eqNullSafe(col("first.id")) & (
        col("digest") == col("first.digest")
    )
    return restore_input_columns(
        prefix_input_columns(df, digest=digest).join(clusters, "digest", "left"),
        class_id=coalesce("first.id", row_id),
        n_links=zeroifnull("n_links"),
        kept=isnull("first") | is_representative,
    )
