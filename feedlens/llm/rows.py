"""Telling rows apart by what they hold, for tables whose keys may be null or repeated."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of a table, also those with a dot in their name."""
    return [F.col(f"`{name}`") for name in df.columns]


def row_hash(df: DataFrame, salt: int = 0) -> Column:
    """A 64-bit hash of all columns: equal for equal rows, whatever their place or partition."""
    maps = {name for name, kind in df.dtypes if "map<" in kind or kind == "variant"}
    return F.xxhash64(F.lit(salt), *(F.to_json(F.struct(c)) if name in maps else c for name, c in zip(df.columns, columns_of(df), strict=True)))


def set_aside(df: DataFrame, *needed: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Pack all columns but ``needed`` into one, and a function that puts every column back in its place.

    In between, an operator can add columns of any name without touching those of the table.
    """
    others = [c for name, c in zip(df.columns, columns_of(df), strict=True) if name not in needed]
    packed = df.select(*needed, F.struct(*others).alias("_aside")) if others else df
    return packed, lambda result: result.select(*(F.col(f"`{c}`") if c in needed else F.col("_aside")[c].alias(c) for c in df.columns))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by an integer column so that none of its values is split between two tables."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        values = batch.column(key).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if waiting and (cut or waiting[-1].column(key)[0].as_py() != values[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
