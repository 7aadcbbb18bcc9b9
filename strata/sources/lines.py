"""Text files line by line, with each line's number, however large a file is.

Spark deals a large file to many tasks, none of which knows how many lines lie before its
part.  So the lines of each part are counted first; added up, the counts tell at which
number every part begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.objects import relative_key


def without_return(line: str = "line") -> Column:
    """A line without the carriage return that some systems end lines with."""
    return F.regexp_replace(line, "\r\\z", "")


def file_key(root: str) -> Column:
    """A file's path relative to ``root``.  It comes percent-encoded, where a plus sign stands for itself."""
    return relative_key(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), root)


def read_numbered_lines(spark: SparkSession, root: str, is_header: Callable[[Column], Column], glob: str = "*") -> DataFrame:
    """``(file_path, line_no, line, header)`` for each line of each file under ``root``.

    ``header`` is the file's first line if ``is_header`` holds for it, else NULL.  Line numbers begin at 1; only
    line feeds end a line.  The files are read twice, and must not change in between.
    """
    lines = (spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root)
             .select(file_key(root).alias("file_path"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    # A possible header is part of the key, so that counting keeps only numbers for each key.
    clean = without_return()
    counts = (lines.groupBy("file_path", "_start", F.when((F.col("_start") == 0) & is_header(clean), clean).alias("header"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first")))
    parts = (counts.groupBy("file_path", "_start")
             .agg(F.sum("n").alias("_n"), F.min("first").alias("_first"), F.min_by("header", "first").alias("header")))
    in_file = Window.partitionBy("file_path").orderBy("_start")
    before = F.coalesce(F.sum("_n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("_before", before).withColumn("header", F.first("header").over(in_file))
    place = F.col("_id") - F.col("_first")
    changed = F.raise_error(F.concat(F.lit("a file changed while it was read: "), "file_path")).cast("bigint")
    number = F.when((place >= 0) & (place < F.col("_n")), F.col("_before") + place + 1).otherwise(changed)
    return (lines.join(parts, ["file_path", "_start"], "left")
            .select("file_path", number.alias("line_no"), "line", "header"))
