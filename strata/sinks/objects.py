"""One object file per row, written by the executors.

Spark's file writers name their own part files, so a layout where each
document is an object at a given key (as uploaders produce) is written with a
filesystem client inside ``mapInPandas``: each task writes the objects of its
own rows, in parallel, and reports what it wrote.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import bound_batches, ensure_dir, ship_package
from strata.sources.objects import filesystem


def write_object_files(df: DataFrame, root: str, key_col: str, body_col: str) -> DataFrame:
    """Write each row's ``body_col`` as UTF-8 bytes to ``root/<key_col>``.

    Bodies are written exactly: no line feed is added and line endings are kept;
    an empty body gives an empty file and a NULL body gives no file.  Returns a
    lazy DataFrame of ``(key, bytes)`` for the written objects; an action on it
    performs the writes (writing the same bytes again is harmless).
    """
    ensure_dir(root)
    bound_batches(df.sparkSession)
    ship_package(df.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, base = filesystem(root)
        made: set[str] = set()
        for pdf in batches:
            sizes = []
            for key, body in zip(pdf[key_col], pdf[body_col]):
                data = body.encode("utf-8")
                path = f"{base}/{key.lstrip('/')}"
                parent = path.rsplit("/", 1)[0]
                if parent not in made:
                    client.create_dir(parent, recursive=True)
                    made.add(parent)
                with client.open_output_stream(path) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"key": pdf[key_col], "bytes": pd.Series(sizes, dtype="int64")})

    rows = df.where(F.col(body_col).isNotNull() & F.col(key_col).isNotNull()).select(key_col, body_col)
    return rows.mapInPandas(write, "key string, bytes long")
