"""Helpers for adding result columns to a corpus without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when, xxhash64


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so that an operator's temporary columns cannot collide with them."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``extra_cols``, which replace fields of the same name."""
    replaced_names = {name.lower() for name in df.select(*extra_cols).columns}
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in retained_names], *extra_cols
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. The generator stops downstream filters from re-evaluating it."""
    packed_df = docs.select(pack_row(), inline(array(struct_col)))
    return unpack_row(packed_df, *packed_df.columns[1:])


def document_key() -> Column:
    """Build a compact, non-null join key named ``key`` that distinguishes different texts with the same id."""
    # Nullable fields keep the key's type identical to its stored copy, avoiding a cast that would force a shuffle on join.
    text_hash = when(col("text").isNotNull(), xxhash64("text"))
    return struct("doc_id", text_hash.alias("text_hash")).alias("key")
