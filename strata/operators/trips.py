"""Trip-table operators: the silver filter, the derived column, row counts and
the current version of each trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedupe import latest_per_key

# A later delivery of a trip replaces an earlier one; ties go to the greater file.
VERSION_ORDER = ("ingested_at", "source_file")


def _numeric(df: DataFrame, column: str) -> Column:
    """The column as a number; string columns are cast, unparsable text is NULL."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return F.expr(f"try_cast(`{column}` AS double)")
    return F.col(column)


def positive(df: DataFrame, column: str = "passenger_count") -> Column:
    """Predicate: ``column`` is above zero (text is read as a number first)."""
    return _numeric(df, column) > 0


def filter_positive(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Keep rows whose ``column`` is above zero; zero, negative and NULL go."""
    return df.where(positive(df, column))


def derive_increment(df: DataFrame, column: str = "passenger_count", by: int = 1,
                     out: str = "new_column") -> DataFrame:
    """Append ``column + by``; NULL stays NULL and an overflow gives NULL."""
    return df.withColumn(out, F.try_add(F.col(column), F.lit(by).cast(df.schema[column].dataType)))


def row_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """One pass: rows before and after a filter."""
    return df.agg(F.count(F.lit(1)).alias("rows_in"),
                  F.count_if(F.coalesce(predicate, F.lit(False))).alias("rows_out"))


def current_trips(trips: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per trip_id: its most recently ingested version.

    Pass ``columns`` to carry only what the caller needs through the shuffle.
    """
    return latest_per_key(trips, ["trip_id"], VERSION_ORDER, columns)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None, text: str | None = None,
            chars: int = 200) -> DataFrame:
    """The first ``n`` rows (by ``order_by`` when given, a top-n rather than a
    full sort) with ``text`` cut to its first ``chars`` characters."""
    out = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if text:
        out = out.withColumn(text, F.substring(text, 1, chars))
    return out
