"""Fitting a text model on labelled documents, and scoring documents with it."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mailpulse.llm.texts import groups

#: A model is fitted on about so many labelled documents at most, chosen by a hash of their ids.
MAX_LABELLED = 10_000
#: Characters of the texts that are described or scored at a time.
GROUP_CHARS = 500_000


def fitted_model(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: list[str],
    describe: Callable[[list[str]], tuple[np.ndarray, ...]],
    fit: Callable[..., Any],
    id_column: str = "doc_id",
    text_column: str = "text",
    max_labelled: int = MAX_LABELLED,
) -> Any:
    """What ``fit`` makes of labelled texts.

    It is given the arrays that ``describe`` makes of the texts, and an array with a column of
    0 and 1 for each label. Texts are described as they come in, so none of them is held.

    One task fits the model. The number of its texts is bounded by ``max_labelled``, and so
    are the ids and labels that are broadcast to find them. Rows of ``labels`` without an id
    or one of the labels are left out; of repeated ids, the smallest labels count.
    """
    complete = (
        labels.dropna(subset=[id_column, *label_columns])
        .groupBy(F.col(id_column).alias("__id"))
        .agg(F.min(F.struct(*label_columns)).alias("__labels"))
    )
    share = max_labelled / max(complete.count(), 1)
    chosen = complete.where(F.pmod(F.xxhash64("__id"), F.lit(1 << 30)) < int((1 << 30) * share))
    rows = (
        docs.select(F.col(id_column).alias("__id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "__id")
        .select(F.xxhash64("__id").alias("at"), "text", *(F.col("__labels")[c].cast("int").alias(c) for c in label_columns))
        .repartition(1)
        .sortWithinPartitions("at", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels = [describe([])], [np.empty((0, len(label_columns)), int)]
        for batch in batches:
            parts += [describe(g) for g in groups((x.as_py() for x in batch.column(1)), GROUP_CHARS)]
            labels.append(np.column_stack([c.to_numpy() for c in batch.columns[2:]]))
        columns = [*zip(*parts)]
        parts.clear()
        if len(y := np.concatenate(labels)):
            model = fit(*(np.concatenate(columns.pop(0)) for _ in range(len(columns))), y)
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    found = rows.mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else fit(*describe([]), np.empty((0, len(label_columns)), int))


def with_scores(
    docs: DataFrame, names: list[str], score: Callable[[list[str]], np.ndarray], keep: list[str], text_column: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every document and its scores; a NULL text counts as empty."""
    columns = keep if text_column in keep else [*keep, text_column]
    rows, at = docs.select(*columns), columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = (x.as_py() for x in batch.column(at))
            scores = np.concatenate([score(g).reshape(len(g), -1) for g in groups(texts, GROUP_CHARS)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *map(pa.array, scores.T.astype(float))], names=[*keep, *names]
            )

    return rows.mapInArrow(run, StructType([*rows.schema.fields[: len(keep)], *(StructField(n, DoubleType()) for n in names)]))
