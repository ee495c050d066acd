"""User-supplied Python logic, for rules that cannot be written as Spark expressions.

Rows reach Python in Arrow batches (``mapInPandas``), never one by one through
the JVM. Folds take a mergeable accumulator (zero, step, merge, finish), as a
Spark ``Aggregator`` does: each range partition folds its share of a group in
order, and the few partial states per group are merged in order afterwards, so a
group larger than one task's memory still works.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkwrangle.operators.ordering import _cols


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so Python workers need not import the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_by_value(__name__)


def apply_record_function(df: DataFrame, fn: Callable[[dict], dict | None], schema: str | StructType) -> DataFrame:
    """Run ``fn`` on each record (a dict of column values): a returned dict becomes an output
    row with ``schema``; ``None`` drops the record, so ``fn`` can filter, transform or both."""
    out_schema = schema

    names = _field_names(out_schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                rec = {k: (None if isinstance(v, float) and v != v else v) for k, v in rec.items()}
                r = fn(rec)
                if r is not None:
                    out.append(r)
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def _field_names(schema) -> list[str]:
    if isinstance(schema, StructType):
        return [f.name for f in schema.fields]
    return [part.strip().split()[0] for part in schema.split(",")]


@dataclass
class Accumulator:
    """A mergeable fold: ``zero()`` starts a state, ``step(state, row)`` folds one row (a
    namedtuple), ``merge(a, b)`` joins the states of two consecutive runs, and
    ``finish(state)`` returns the output values as a tuple."""

    zero: Callable[[], object]
    step: Callable[[object, object], object]
    merge: Callable[[object, object], object]
    finish: Callable[[object], tuple]


def fold_groups(df: DataFrame, keys: Sequence[str], order_by, acc: Accumulator, schema: str, partitions: int | None = None) -> DataFrame:
    """Fold each group's rows in ``order_by`` order with a mergeable accumulator.

    ``schema`` names the output columns after the keys. Rows are range partitioned
    on (keys, order), so a hot group spans several tasks; each task folds its runs,
    and the partial states are merged per group in partition order.
    """
    import pickle

    keys = list(keys)
    order = [*[F.col(k).asc_nulls_last() for k in keys], *_cols(order_by)]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    partial_schema = f"{key_ddl}, _pid int, _state binary"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext, cloudpickle

        pid = TaskContext.get().partitionId()
        cur_key, state, out = None, None, []
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                k = tuple(getattr(row, c) for c in keys)
                if k != cur_key:
                    if cur_key is not None:
                        out.append((*cur_key, pid, cloudpickle.dumps(state)))
                    cur_key, state = k, acc.zero()
                state = acc.step(state, row)
            if out:  # handed on with each batch, so that a task holds one open state
                yield pd.DataFrame(out, columns=[*keys, "_pid", "_state"])
                out = []
        if cur_key is not None:
            yield pd.DataFrame([(*cur_key, pid, cloudpickle.dumps(state))], columns=[*keys, "_pid", "_state"])

    partials = ranged.mapInPandas(partial, partial_schema)
    # A group's partial states are at most one per partition it spans: collect them
    # per group on the JVM side, then merge many groups per Arrow batch.
    grouped = partials.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_pid", "_state"))).alias("parts"))
    names = _field_names(schema)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for *key, parts in zip(*[pdf[k] for k in keys], pdf["parts"]):
                state = None
                for part in parts:
                    s = pickle.loads(part["_state"])
                    state = s if state is None else acc.merge(state, s)
                out.append((*key, *acc.finish(state)))
            yield pd.DataFrame(out, columns=[*keys, *names])

    out_schema = f"{key_ddl}, {schema}"
    return grouped.mapInPandas(combine, out_schema)
