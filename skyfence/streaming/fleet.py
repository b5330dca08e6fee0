"""Per-drone state of a stream, held for many drones at once.

A drone sends few reports between two micro-batches, far too few to pay for a
call of a Python function of its own. Drones are therefore dealt into a fixed
number of parts by a hash of their id. A state function sees all new reports of
one part, and its state is one table with the rows of all the part's drones,
which numpy handles as a whole. A part is small beside the fleet, so no task
holds more than a few parts' rows at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

# Fixed by the state that a checkpoint holds.
PARTS = 256

# Rows that travel to and from a state function as one. Spark collects 10,000 rows before it sends them on, so this bounds what a task holds.
ELEMENTS_PER_ROW = 64

_NUMPY = {LongType(): "i8", DoubleType(): "f8", IntegerType(): "i4", BooleanType(): "?"}
_MISSING = np.iinfo("i8").min


def part_of(drone_id: str) -> Column:
    return F.pmod(F.hash(drone_id), F.lit(PARTS))


def apply_by_part(rows: DataFrame, function: Callable, output: StructType | str, timeout: str, part: str | None = None) -> DataFrame:
    """``function`` applied to each part of the drones, with a state read by ``held_rows`` and written by ``hold``.

    The part follows from ``drone_id``, unless the column ``part`` names it.
    Spark spends far more on a row that enters or leaves a state function than on
    its numbers. Up to ``ELEMENTS_PER_ROW`` rows of a part therefore travel as one,
    with each column's numbers as bytes; only text stays an array.
    """
    fields = StructType.fromDDL(output) if isinstance(output, str) else output
    numbers = {f.name: _NUMPY[f.dataType] for f in fields if f.dataType in _NUMPY}
    short = StructType([StructField(f.name, BinaryType() if f.name in numbers else ArrayType(f.dataType)) for f in fields])
    parts = rows.withColumn("_part", F.col(part) if part else part_of("drone_id")).drop(*([part] if part else []))
    # Timeouts follow a column that has to reach the state function as it is.
    dtypes = {f.name: _NUMPY[f.dataType] for f in parts.schema if f.name != "_part"} if timeout == GroupStateTimeout.NoTimeout else None
    if dtypes:
        parts = parts.mapInArrow(_pack, StructType([StructField(n, BinaryType()) for n in dtypes]).add("_part", IntegerType()))

    def apply(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if dtypes:
            batches = (pd.DataFrame({n: np.frombuffer(b"".join(b[n]), t) for n, t in dtypes.items()}) for b in batches)
        for found in function(key, batches, state):
            rows = in_short_arrays(found.astype(numbers))
            yield rows.assign(**{n: [values.tobytes() for values in rows[n]] for n in numbers})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(batch.schema.names, batch.columns, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(b"".join(c.to_pylist()), numbers[n])) if n in numbers else c.flatten() for n, c in columns], batch.schema.names
            )

    return parts.groupBy("_part").applyInPandasWithState(apply, short, "held binary", "append", timeout).mapInArrow(unpack, fields)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the same part as one row, with each column's numbers as bytes."""
    for batch in batches:
        part = batch["_part"].to_numpy()
        order = np.argsort(part, kind="stable")
        part, places = part[order], np.arange(len(part))
        first = np.maximum.accumulate(np.where(starts(part), places, 0))
        begins = np.flatnonzero((places - first) % ELEMENTS_PER_ROW == 0)
        ends = np.append(begins, len(part))
        packed = []
        for name in batch.schema.names[:-1]:
            # Only an arrival time can be missing, and then comes before all others.
            column = batch[name].fill_null(_MISSING) if batch[name].null_count else batch[name]
            values = column.to_numpy(zero_copy_only=False)[order]
            offsets = (ends * values.itemsize).astype("i4")
            packed.append(pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
        yield pa.RecordBatch.from_arrays([*packed, pa.array(part[begins])], batch.schema.names)


def in_short_arrays(found: pd.DataFrame) -> pd.DataFrame:
    """The same table with up to ``ELEMENTS_PER_ROW`` rows in each row, as arrays."""
    starts_at = range(0, len(found), ELEMENTS_PER_ROW)
    columns = {name: found[name].to_numpy() for name in found}
    return pd.DataFrame({name: [values[i : i + ELEMENTS_PER_ROW] for i in starts_at] for name, values in columns.items()})


def held_rows(state: GroupState, dtype: np.dtype) -> np.ndarray:
    """The part's rows that earlier micro-batches left in the state."""
    return np.frombuffer(bytes(state.get[0]) if state.exists else b"", dtype)


def hold(state: GroupState, rows: np.ndarray) -> None:
    state.update((rows.tobytes(),))


def records(batches: Iterator[pd.DataFrame], dtype: np.dtype) -> np.ndarray:
    """New rows as an array with the fields of ``dtype``."""
    frames = list(batches)
    found = np.empty(sum(map(len, frames)), dtype)
    for name in dtype.names:
        found[name] = np.concatenate([f[name].to_numpy() for f in frames]) if frames else []
    return found


def starts(sorted_ids: np.ndarray) -> np.ndarray:
    """Whether a row is the first with its id."""
    return np.append(True, sorted_ids[1:] != sorted_ids[:-1])[: len(sorted_ids)]


def greatest_so_far(*keys: np.ndarray) -> np.ndarray:
    """For each row, the index of the greatest among the rows up to it; ``keys`` as for ``np.lexsort``, the last one counts most.

    With rows sorted by drone, and the drone as last key, this is the greatest of the same drone.
    """
    order = np.lexsort(keys)
    rank = np.empty(len(order), int)
    rank[order] = np.arange(len(order))
    return order[np.maximum.accumulate(rank)]
