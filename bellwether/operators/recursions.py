"""Apply a recurrence that cannot be expressed in SQL to every stored series.

Most series are short, so many are sent to Python at once in sorted batches, which is much cheaper than
one group per series. A task holds one batch in memory, plus at most one complete series.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bellwether.session import repartition_across_cores

Kernel = Callable[..., dict]


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no series spans a batch boundary."""
    pending = []
    for batch in batches:
        last_id = batch["series_id"][-1]
        if pending and pending[-1]["series_id"][-1] != last_id:
            split_index = pc.index(batch["series_id"], last_id).as_py()
            yield pa.Table.from_batches([*pending, batch.slice(0, split_index)])
            pending, batch = [], batch.slice(split_index)
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _apply_kernel(kernel: Kernel, table: pa.Table, schema: pa.Schema) -> pa.Table:
    inputs = {
        name: table[name].to_numpy()
        for name in table.column_names
        if name != "series_id"
    }
    runs = pc.run_end_encode(table["series_id"].combine_chunks())
    run_ends = runs.run_ends.to_pylist()
    output_names = schema.names[1:]
    spans = zip([0, *run_ends], run_ends)
    outputs = [
        kernel(**{name: column[start:end] for name, column in inputs.items()})
        for start, end in spans
    ]
    if not any(outputs):
        return schema.empty_table()
    row_counts = [len(output.get(output_names[0], ())) for output in outputs]
    ids = runs.values.take(np.repeat(np.arange(len(outputs)), row_counts))
    columns = (
        np.concatenate([output[name] for output in outputs if output])
        for name in output_names
    )
    return pa.table(
        [ids, *(pa.array(column, from_pandas=True) for column in columns)], schema.names
    ).cast(schema)


def apply_per_series(
    df: DataFrame, order: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply `kernel` to each series and return `series_id` plus the columns in `schema`.

    `kernel` receives the other columns of `df` as keyword arguments, each a NumPy array sorted by `order`.
    It returns a dict of output columns, with NaN for null, or an empty dict to emit no rows.
    """
    output_schema = StructType.fromDDL(f"series_id string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches):
            yield from _apply_kernel(kernel, table, arrow_schema).to_batches()

    return (
        repartition_across_cores(df, "series_id")
        .sortWithinPartitions("series_id", order)
        .mapInArrow(process_partition, output_schema)
    )
