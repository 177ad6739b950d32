"""Passing intermediate tables and sums between the stages of a job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import work_dir

SUMS = "slot long, part binary"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder in the session's shared folder, and read from there.

    Later stages survive lost executors, as every machine reaches the files,
    and the work behind ``df`` runs once.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sum_parts(total: np.ndarray, slots: int = 16) -> pd.DataFrame:
    """One task's array as rows for ``summed``: equal pieces of float64 numbers."""
    pieces = np.array_split(np.asarray(total, np.float64).ravel(), slots)
    return pd.DataFrame({"slot": range(len(pieces)), "part": [x.tobytes() for x in pieces]})


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """Sum the tasks' arrays element by element; ``size`` is the fixed length of each array.

    Every slot's pieces meet in one task, which adds them up as they arrive
    and so holds one piece a slot. Only the sum comes to the driver.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, part in zip(batch["slot"], batch["part"]):
                piece = np.frombuffer(part)
                sums[slot] = sums[slot] + piece if slot in sums else piece
        yield pd.DataFrame({"slot": list(sums), "part": [x.tobytes() for x in sums.values()]})

    rows = parts.repartition(16, F.col("slot")).mapInPandas(add, SUMS).collect()
    out = np.concatenate([np.frombuffer(r["part"]) for r in sorted(rows)]) if rows else np.zeros(0)
    return out if len(out) else np.zeros(size)
