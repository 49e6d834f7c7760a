"""Distributed training examples and aggregations over them.

Every fit in this package makes a few passes of the same kind: tasks reduce their Arrow batches to
partial sums whose size depends only on the model, and a tree aggregation combines those sums.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pathcredit.sources.scratch import materialize

# Every task holds the whole model, so the feature count is validated against this setting first.
FEATURES_SETTING = "spark.pathcredit.maxFeatures"
MAX_FEATURES = 1_000_000
SUMS_FETCHED = 32


class Batch:
    """A batch of examples as a sparse feature matrix, with other columns accessible by name."""

    def __init__(self, records: pa.RecordBatch, names: pa.Array):
        self._records = records
        self.features = records["features"]
        entries = self.features.flatten()
        self.size = records.num_rows
        self.width = len(names)
        self.rows = pc.list_parent_indices(self.features).to_numpy()
        self.columns = pc.index_in(entries.field("name"), names).to_numpy()
        self.values = entries.field("value").to_numpy()

    def __getitem__(self, column: str) -> np.ndarray:
        return self._records[column].to_numpy()

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ coefficients``."""
        return np.bincount(
            self.rows, self.values * coefficients[self.columns], self.size
        )

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute the weighted column sums ``row_weights @ X**power``."""
        return np.bincount(
            self.columns, self.values**power * row_weights[self.rows], self.width
        )

    def squared_norms(self) -> np.ndarray:
        """Compute the squared L2 norm of each row."""
        return np.bincount(self.rows, self.values**2, self.size)

    def gram(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix ``X.T @ diag(row_weights) @ X``."""
        dense = np.zeros((self.size, self.width))
        dense[self.rows, self.columns] = self.values
        return (dense.T * row_weights) @ dense


class Examples:
    """A training set whose ``features`` column lists ``(name, value)`` structs, unique by name.

    Rows are stored as serialized Arrow batches to avoid row-by-row conversion on every pass.
    """

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self._other_columns = rows.drop("features").schema.toDDL()
        self._blocks = materialize(
            rows.mapInArrow(_serialize_batches, "names array<string>, block binary")
        )
        max_features = int(self.spark.conf.get(FEATURES_SETTING, str(MAX_FEATURES)))
        name_rows = (
            self._blocks.selectExpr("explode(names)").distinct().take(max_features + 1)
        )
        if len(name_rows) > max_features:
            raise ValueError(
                f"there are more than {max_features} features; raise {FEATURES_SETTING}"
            )
        self.names = sorted(row[0] for row in name_rows)

    def total(self, aggregate_fn: Callable[[Batch], Sequence]) -> list[np.ndarray]:
        """Apply ``aggregate_fn`` to every batch and sum the scalars and arrays it returns.

        Each sum is returned as a flat array. Requires at least one example.
        """
        names = pa.array(self.names, pa.string())

        def compute_partial_sums(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_partition(
                aggregate_fn(Batch(records, names))
                for records in _deserialize_batches(blocks)
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_partition(_iter_partial_sums(batches))

        schema = "sums array<array<double>>"
        partial_sums = self._blocks.mapInArrow(compute_partial_sums, schema)
        if self._blocks.rdd.getNumPartitions() > SUMS_FETCHED:
            partial_sums = partial_sums.repartition(SUMS_FETCHED).mapInArrow(
                merge_partial_sums, schema
            )
        return [
            sum(parts)
            for parts in zip(*_iter_partial_sums(partial_sums.toArrow().to_batches()))
        ]

    def evaluate(
        self, transform_fn: Callable[[Batch], dict[str, np.ndarray]], schema: str
    ) -> DataFrame:
        """Return the examples with ``features`` replaced by the columns from ``transform_fn``."""
        names = pa.array(self.names, pa.string())

        def transform_partition(
            blocks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in _deserialize_batches(blocks):
                result = records.drop_columns("features")
                for column, values in transform_fn(Batch(records, names)).items():
                    result = result.append_column(column, pa.array(values))
                yield result

        return self._blocks.mapInArrow(
            transform_partition, f"{self._other_columns}, {schema}"
        )


def create_parameter_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of model parameters."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def feature(name: str, value: str) -> str:
    """Build the SQL expression for one entry of a ``features`` column."""
    return f"named_struct('name', {name}, 'value', double({value}))"


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema) as writer:
            writer.write_batch(records)
        names = records["features"].flatten().field("name").unique().to_pylist()
        names = pa.array([names], pa.list_(pa.string()))
        yield pa.record_batch({"names": names, "block": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def _sum_partition(partial_sums: Iterator[Sequence]) -> Iterator[pa.RecordBatch]:
    sums = None
    for parts in partial_sums:
        parts = [np.ravel(part).astype(float) for part in parts]
        sums = parts if sums is None else [a + b for a, b in zip(sums, parts)]
    if sums is not None:
        yield pa.record_batch(
            {"sums": pa.array([sums], pa.list_(pa.list_(pa.float64())))}
        )


def _iter_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in batches:
        yield from batch["sums"].to_numpy(zero_copy_only=False)
