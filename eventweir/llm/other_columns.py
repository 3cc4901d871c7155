"""Pass unused columns through an operator unchanged, regardless of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from eventweir.functions.columns import quoted


class PassthroughColumns:
    """All columns of `df` except `excluded_columns`, `packed` into a struct to avoid name collisions."""

    def __init__(self, df: DataFrame, *excluded_columns: str) -> None:
        self.schema = df.drop(*excluded_columns).schema
        fields = (
            col(quoted(name)).alias(f"_{i}") for i, name in enumerate(self.schema.names)
        )
        # Add a placeholder field because Parquet does not allow empty structs.
        self.packed = struct(*fields, lit(True).alias("present"))

    def unpacked(self, struct_column: str) -> list[Column]:
        return [
            col(f"{struct_column}._{i}").alias(name)
            for i, name in enumerate(self.schema.names)
        ]
