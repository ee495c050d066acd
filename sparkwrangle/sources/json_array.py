"""Read one large JSON file that holds a single array, by many tasks.

A reader that starts in the middle of the file can't tell whether it stands inside a string.
So a first pass counts, for each stretch of the file, its quotes and the change in depth for
either case. Put together in order, these few numbers say how each stretch begins, and a second
pass cuts every stretch at the borders of the array's elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DEPTH = np.zeros(256, np.int8)
_DEPTH[[ord("["), ord("{")]], _DEPTH[[ord("]"), ord("}")]] = 1, -1
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in '[]{},"']] = True


def _open(path: str) -> pa.NativeFile:
    """The file in any store that Arrow knows, or at a local path."""
    store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    return store.open_input_file(name)


def _stretch(file: pa.NativeFile, start: int, end: int) -> tuple[int, bytes]:
    """The bytes from ``start`` to ``end``, both moved on until no backslash stands before them."""

    def moved(at: int) -> int:
        while 0 < at < file.size() and file.read_at(1, at - 1) == b"\\":
            at += 1
        return at

    start, end = moved(start), moved(min(end, file.size()))
    return start, file.read_at(end - start, start)


def _marks(data: bytes, quoted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and characters of all brackets, commas and quotes, and which stand inside a string."""
    # Backslashes pair up from the left, so what is left before a quote escapes it.
    plain = np.frombuffer(data.replace(rb"\\", b"__").replace(rb"\"", b"__"), np.uint8)
    at = np.flatnonzero(_MARKS[plain])
    sign = plain[at]
    return at, sign, (np.cumsum(sign == ord('"')) + quoted) % 2 == 1


def _summaries(path: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open(path) as file:
            for batch in batches:
                for k in batch.column("id").to_pylist():
                    _, data = _stretch(file, k * size, (k + 1) * size)
                    _, sign, inside = _marks(data, False)
                    depth = _DEPTH[sign].astype(int)
                    row = [[k], [int((sign == ord('"')).sum()) % 2], [int(depth[~inside].sum())], [int(depth[inside].sum())]]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in row], ["k", "odd", "outside", "inside"])

    return run


def _elements(path: str, size: int):
    def cut(file: pa.NativeFile, k: int, quoted: bool, depth: int) -> Iterator[str]:
        """The elements that begin in this stretch; the last is followed to its end."""
        start, data = _stretch(file, k * size, (k + 1) * size)
        own, more = len(data), size
        while True:
            at, sign, inside = _marks(data, quoted)
            at, sign = at[~inside], sign[~inside]
            level = depth + np.cumsum(_DEPTH[sign], dtype=np.int64)
            comma = (sign == ord(",")) & (level == 1)
            begins = at[comma | ((sign == ord("[")) & (level == 1))] + 1
            ends = at[comma | ((sign == ord("]")) & (level == 0))]
            begins = begins[begins <= own]
            ends = ends[np.searchsorted(ends, begins)] if len(begins) and len(ends) and ends[-1] >= begins[-1] else None
            if not len(begins):
                return
            if ends is not None:
                break
            after, next_data = _stretch(file, start + len(data), start + len(data) + more)
            data, more = data + next_data, 2 * more
        for a, b in zip(begins, ends):
            text = data[a:b].decode().strip()
            if text:
                yield text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open(path) as file:
            for batch in batches:
                for k, quoted, depth in zip(*(batch.column(c).to_pylist() for c in ("k", "quoted", "depth"))):
                    texts = []
                    for text in cut(file, k, bool(quoted), depth):
                        texts.append(text)
                        if len(texts) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(texts)], ["element"])
                            texts = []
                    yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["element"])

    return run


def read_json_array(spark: SparkSession, path: str, stretch_bytes: int = 32 << 20) -> DataFrame:
    """``(element)``: the JSON text of each element of the array that the file at ``path`` holds.

    All executors must see the file. One that isn't a single complete array is an error.
    """
    with _open(path) as file:
        count = -(-file.size() // stretch_bytes)
        begin = file.read_at(min(file.size(), 1 << 16), 0).removeprefix(b"\xef\xbb\xbf").lstrip()[:1]
    stretches = lambda: spark.range(0, count, numPartitions=max(1, min(count, 100_000)))
    rows = sorted(map(tuple, stretches().mapInArrow(_summaries(path, stretch_bytes), "k long, odd long, outside long, inside long").collect()))  # four numbers a stretch
    starts, quoted, depth = [], 0, 0
    for k, odd, outside, inside in rows:
        starts.append((k, quoted, depth))
        depth += inside if quoted else outside
        quoted ^= odd
    if begin != b"[" or quoted or depth:
        raise ValueError(f"{path} does not hold one complete JSON array")
    known = spark.createDataFrame(starts, "k long, quoted long, depth long").repartition(max(1, min(count, 100_000)), "k")
    return known.mapInArrow(_elements(path, stretch_bytes), "element string")


def typed_elements(elements: DataFrame, schema: str | StructType, options: dict[str, str] | None = None) -> DataFrame:
    """The fields of elements that are objects, by a declared schema."""
    parsed: Column = F.from_json("element", schema, options or {})
    return elements.select(parsed.alias("_e")).select("_e.*")
