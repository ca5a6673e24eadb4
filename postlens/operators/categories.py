"""Indexing and one-hot encoding for categorical columns of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.joins import lookup_join
from postlens.operators.ranking import number_rows


@dataclass(frozen=True)
class CodeTable:
    """Maps a column's `size` known values to zero-based indices by descending frequency.

    Null and unseen values share the extra index `size`. The mapping is a DataFrame with the
    columns `<column>`, `<column>_index` and `frequency`, so it need not fit on one machine.
    """

    column: str
    codes: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str, weight: str | None = None) -> "CodeTable":
        """Fit the index mapping, breaking frequency ties in code point order.

        Rows are weighted by the `weight` column if given, and count once otherwise.
        """
        frequency = F.sum(weight) if weight else F.count("*")
        counts_df = df.groupBy(column).agg(frequency.alias("frequency"))
        ranked_df = number_rows(
            counts_df, [F.isnull(column), F.desc("frequency"), column]
        )
        index = (F.col("position") - 1).cast("int").alias(f"{column}_index")
        codes = ranked_df.select(column, index, "frequency")
        return cls(column, codes, codes.filter(F.isnotnull(column)).count())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `<column>_index` to a DataFrame that contains the categorical column."""
        indexed_df = lookup_join(df, self.codes.drop("frequency"), self.column, "left")
        return indexed_df.fillna({f"{self.column}_index": self.size})

    def encode(self, df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
        """Add a sparse vector of the numeric columns followed by the one-hot encoded category.

        The vector is stored as `vector_size`, `slots` (indices of non-zero entries) and
        `slot_values`. Null and unseen categories are encoded as all zeros.
        """
        category_index = F.col(f"{self.column}_index")
        index_value_pairs = [
            (F.lit(index), F.col(name)) for index, name in enumerate(numeric_cols)
        ]
        index_value_pairs.append(
            (category_index + len(numeric_cols), category_index < self.size)
        )
        entries = [
            F.struct(index.alias("slot"), value.cast("double").alias("value"))
            for index, value in index_value_pairs
        ]
        non_zero = F.filter(F.array(*entries), lambda entry: entry["value"] != 0)
        encoded_df = self.apply(df).withColumn("entries", non_zero)
        return encoded_df.select(
            *df.columns,
            F.lit(len(numeric_cols) + self.size).alias("vector_size"),
            F.col("entries.slot").alias("slots"),
            F.col("entries.value").alias("slot_values"),
        )
