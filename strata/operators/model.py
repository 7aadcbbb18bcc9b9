"""Calling a language model from the executors.

A *backend* is a picklable factory, called once per task, that returns a
function from a list of prompts to a list of replies (same length and order).
That lets a backend open one client per task and batch its requests; the task
count bounds the number of concurrent model sessions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from strata.session import ship_package

Backend = Callable[[], Callable[[Sequence[str]], Sequence[str]]]


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows evenly to ``partitions`` tasks of a slow Python stage (default: the
    session's shuffle partitions, or its parallelism if that is higher).

    Rows read from that many files already come in as many parts and are not shuffled,
    unless ``partitions`` is given."""
    spark = df.sparkSession
    want = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if partitions is None and len(df.inputFiles()) >= want:
        return df
    return df.repartition(partitions or want)


def recorded_answers() -> Callable[[Sequence[str]], Sequence[str]]:
    """A backend that plays recordings: each row brings the reply to give as its prompt."""
    return list


def ask(generate: Callable[[list[str]], list[str]], prompts: list[str]) -> list[str]:
    """The backend's replies to ``prompts``, one each."""
    replies = list(generate(prompts)) if prompts else []
    if len(replies) != len(prompts):
        raise RuntimeError("backend returned a different number of replies")
    return replies


def ask_one(generate: Callable[[list[str]], list[str]], prompt: str) -> tuple[str | None, str | None]:
    """The reply to one prompt, or None and what went wrong."""
    try:
        return ask(generate, [prompt])[0], None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"


def llm_generate(df: DataFrame, backend: Backend, column: str = "prompt", out: str = "reply",
                 on_error: str = "fail", partitions: int | None = None) -> DataFrame:
    """Add the model's reply to every row (``out``; plus ``error`` with
    ``on_error="keep"``).

    A NULL prompt is not sent and gets a NULL reply.  With ``on_error="fail"``
    a failing call fails the task (and, after Spark's retries, the job); with
    ``"keep"`` a failed batch is sent again prompt by prompt, and only the rows that
    fail then get a NULL reply and the error text.

    Every action on the result calls the model again, so callers save the
    replies once (see :func:`strata.plans.extraction.text_to_silver`).
    """
    if on_error not in ("fail", "keep"):
        raise ValueError("on_error must be 'fail' or 'keep'")
    ship_package(df.sparkSession)
    base = spread(df, partitions)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema.fields)
    schema = f"{fields}, `{out}` string" + (", error string" if on_error == "keep" else "")
    keep = on_error == "keep"

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        generate = backend()
        for pdf in batches:
            prompts = pdf[column]
            mask = prompts.notna()
            replies, errors = (pd.Series([None] * len(pdf), index=pdf.index, dtype="object") for _ in range(2))
            sent = list(prompts[mask])
            try:
                replies[mask] = ask(generate, sent)
            except Exception:
                if not keep:
                    raise
                outcomes = [ask_one(generate, prompt) for prompt in sent]
                replies[mask] = [reply for reply, _ in outcomes]
                errors[mask] = [error for _, error in outcomes]
            pdf = pdf.copy()
            pdf[out] = replies
            if keep:
                pdf["error"] = errors
            yield pdf

    return base.mapInPandas(call, schema)
