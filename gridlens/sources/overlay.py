"""A stored table in which delivered rows override base table rows, with incremental updates from both sources."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from gridlens.sources.table import Table


@dataclass(frozen=True)
class Overlay:
    """Stores each row's key, effective values, nullable ``base`` values and ``is_delivered`` flag.

    ``outcome`` is an expression over these columns, so merges are idempotent and the two sources
    can be merged in either order. Rows are never deleted, and only changes are written.
    """

    table: Table
    outcome: Column

    def merge_base(self, df: DataFrame) -> None:
        """Upsert new and changed base rows, preserving delivered values."""
        base_df = self._keyed(df, "base")
        if not self.table.latest():
            self.table.replace(
                self._stored(
                    base_df.withColumn("is_delivered", lit(False)), col("base")
                )
            )
            return
        changed_df = base_df.join(self._current(df), self.table.key, "left").filter(
            "NOT base <=> old_base"
        )
        self.table.upsert(
            self._stored(
                changed_df.fillna({"is_delivered": False}),
                expr("if(is_delivered, old, base)"),
            )
        )

    def merge_delivered(self, df: DataFrame) -> None:
        """Upsert delivered rows, which must be unique by key. Requires a prior :meth:`merge_base`."""
        joined_df = self._keyed(df, "new").join(
            self._current(df), self.table.key, "left"
        )
        changed_df = joined_df.filter("is_delivered IS NOT TRUE OR NOT new <=> old")
        changed_df = changed_df.withColumns(
            {"base": col("old_base"), "is_delivered": lit(True)}
        )
        self.table.upsert(self._stored(changed_df, col("new")))

    def read(self) -> DataFrame:
        """Return the key, effective values and outcome of every row."""
        return self.table.read().drop("base", "is_delivered")

    def _values(self, df: DataFrame) -> Column:
        return struct(*df.drop(*self.table.key).columns)

    def _keyed(self, df: DataFrame, name: str) -> DataFrame:
        return df.select(*self.table.key, self._values(df).alias(name))

    def _current(self, template_df: DataFrame) -> DataFrame:
        old_cols = [
            self._values(template_df).alias("old"),
            col("base").alias("old_base"),
        ]
        return self.table.read().select(*self.table.key, *old_cols, "is_delivered")

    def _stored(self, df: DataFrame, values: Column) -> DataFrame:
        flattened_df = df.withColumn("values", values).select(
            *self.table.key, "values.*", "base", "is_delivered"
        )
        return flattened_df.withColumn("outcome", self.outcome)
