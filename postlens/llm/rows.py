"""Helpers that preserve arbitrary input columns through joins without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.joins import lookup_join
from postlens.sources.workspace import materialize


def pack_rows(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select `working_cols` plus a `row` struct containing all columns of `df`."""
    return df.select(*working_cols, F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct and append `result_cols`, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *result_cols)


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `ids` on `doc_id`. No text is shuffled when `ids` is small."""
    ids = materialize(ids.select("doc_id"), "dropped_ids")
    return unpack_rows(
        lookup_join(pack_rows(docs, "doc_id"), ids, "doc_id", "left_anti")
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", among: Column | None = None
) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Ties are broken by row content, so the result is deterministic. Only ids and rows with
    duplicate ids are shuffled. The `among` predicate behaves like a filter applied before
    deduplication, but duplicate detection still scans only the id column.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if among is not None:
        df = df.filter(among)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids, "repeated_ids")
    packed = pack_rows(df, key)
    deduped = (
        lookup_join(packed, duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unpack_rows(
        lookup_join(packed, duplicate_ids, key, "left_anti").unionByName(deduped)
    )
