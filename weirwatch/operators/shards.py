"""Sharding of training data into bounded-size matrices that tasks can iterate over repeatedly.

Rows are shuffled to their shards once, scaled, and packed into binary blocks, so a pass over cached shards needs no
shuffle or per-row conversion. A client that is too large for one shard is split across several, so per-task memory and
runtime do not depend on the size of the largest client. Shard assignment and row order are determined by the row keys,
so a lost shard is recomputed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from weirwatch.functions.keys import bucket
from weirwatch.functions.vectors import mean_vector
from weirwatch.models.network import Bounds
from weirwatch.operators.batches import find_run_starts, to_matrix
from weirwatch.operators.ranking import running_totals
from weirwatch.operators.skew import join_lookup, assign_shards, join_on
from weirwatch.operators.sums import sum_vectors
from weirwatch.runtime import kept, release, setting, spread, stage

SHARD_BYTES = 128 << 20
# Average bytes of client rows sorted per task. Values are still doubles at that point, regardless of the shard dtype.
SORT_BYTES = 64 << 20
# Maximum tasks per core for equal-sized shards. Each task handles several, limiting shuffle blocks and partial sums.
TASKS_PER_CORE = 8
# Maximum number of copies of a client's state written by one task.
MAX_COPIES = 1024
_BLOCK_BYTES = 1 << 20

_CLIENT_COLUMNS = ("client", "client_rows", "n_shards")
_SHARD_COLUMNS = (*_CLIENT_COLUMNS, "shard")


@dataclass(frozen=True)
class Shard:
    """Input to a task function: one of the ``n_shards`` shards of a client with ``client_rows`` rows.

    If the client was split using a ``RowOrder``, ``first_row`` is this shard's offset within the client's rows.
    """

    client: Any
    client_rows: int
    n_shards: int
    number: int
    rows: np.ndarray
    first_row: int = 0


@dataclass(frozen=True)
class RowOrder:
    """An ordering of a client's rows that may be split only at multiples of ``unit`` rows.

    Rows are sorted by key, or by key hash if ``seed`` is set. Either way, the order is independent of shard boundaries.
    """

    unit: int
    seed: int | None = None


@dataclass(frozen=True)
class TrainingDataset:
    """A training DataFrame and its sharding strategies.

    ``col`` holds the feature vectors, which are scaled by ``bounds``. A numeric ``label`` is appended to each vector.
    ``key`` is used to sort and distribute rows. Rows with equal keys must be exact duplicates; set ``unique_key`` if
    there are none.
    """

    df: DataFrame
    bounds: Bounds
    key: str | None = None
    col: str = "features"
    label: str | None = None
    dtype: str = "float64"
    unique_key: bool = False

    @property
    def width(self) -> int:
        return len(self.bounds.features) + (self.label is not None)

    @property
    def _cores(self) -> int:
        return self.df.sparkSession.sparkContext.defaultParallelism

    def _rows_in(self, n_bytes: int) -> int:
        return max(n_bytes // (self.width * np.dtype(self.dtype).itemsize), 1)

    def _rows(self, client: str | None = None) -> DataFrame:
        return self.df.select(
            (F.lit(0) if client is None else F.col(client)).alias("client"),
            (F.lit(0) if self.key is None else F.col(self.key)).alias("key"),
            F.col(self.col).alias("vector"),
            (F.lit(0) if self.label is None else F.col(self.label))
            .cast("double")
            .alias("label"),
        )

    def in_place(self) -> Shards:
        """Shard rows in their existing layout, for sums that do not depend on order or grouping."""
        df = self._rows()
        n_tasks = max(df.rdd.getNumPartitions(), self._cores)
        shard_id = F.floor(
            F.monotonically_increasing_id() / self._rows_in(4 * _BLOCK_BYTES)
        )
        blocks = self._pack(
            _assign_single_shard(spread(df)).withColumn("shard", shard_id)
        )
        return Shards(blocks, self.bounds, self.width, self.dtype, n_tasks)

    def evenly(self, shard_rows: int) -> Shards:
        """Hash rows into the fewest equal-sized shards of up to about ``shard_rows``, regardless of cluster size."""
        n_rows = self.df.count()
        n_shards = max(math.ceil(n_rows / shard_rows), 1)
        df = self._rows().withColumns(
            {"client_rows": F.lit(n_rows).cast("bigint"), "n_shards": F.lit(n_shards)}
        )
        df = df.withColumn("key", self._place_in(RowOrder(unit=1, seed=0)))
        # Each task emits a model-sized partial sum per pass, so use multiple tasks per core only for large tables.
        tasks_per_core = math.ceil(
            n_rows * self.width * 8 / (SHARD_BYTES * self._cores)
        )
        n_tasks = min(
            n_shards, min(max(tasks_per_core, 1), TASKS_PER_CORE) * self._cores
        )
        return replace(
            self._shuffled(assign_shards(df, "key", self.unique_key), n_tasks),
            n_rows=n_rows,
            depth=n_shards,
        )

    def by_client(
        self, client: str, max_rows: int | None = None, order: RowOrder | None = None
    ) -> Shards:
        """Build one shard per client (including null), splitting clients with more than ``max_rows`` rows.

        Clients are split by hash, which is sufficient for sums. With ``order``, shards are contiguous row ranges.
        """
        max_rows = max_rows or self._rows_in(SHARD_BYTES)
        df = self._rows(client)
        if order is not None:
            max_rows = max(max_rows // order.unit, 1) * order.unit
            df = df.withColumn("key", self._place_in(order))
        counts_df = df.groupBy("client").agg(F.count("*").alias("client_rows"))
        is_large = F.col("client_rows") > max_rows
        hashes = F.collect_list(F.when(is_large, F.xxhash64("client")))
        large_hashes, *stats = counts_df.agg(
            hashes, F.count("*"), F.sum("client_rows"), F.max("client_rows")
        ).first()
        n_clients, n_rows, max_client_rows = (value or 0 for value in stats)
        n_tasks = max(self._cores, math.ceil(n_rows * self.width * 8 / SORT_BYTES))

        if max_client_rows <= max_rows:
            shards = self._shuffled(_assign_single_shard(df), n_tasks)
        elif order is None:
            df = join_lookup(
                df, counts_df.where(is_large), ["client"], spread_by="key", how="left"
            )
            df = df.withColumn(
                "n_shards",
                F.ceil(F.coalesce("client_rows", F.lit(1)) / max_rows).cast("int"),
            )
            shards = self._shuffled(assign_shards(df, "key", self.unique_key), n_tasks)
        else:
            # The list is small: at most one large client per full shard. Unlike a join, a filter is pushed down ahead
            # of the vector computation, so each vector is computed in only one branch.
            is_split = F.xxhash64("client").isin(large_hashes)
            unsplit = self._shuffled(_assign_single_shard(df.where(~is_split)), n_tasks)
            split = self._shuffled(
                self._cut_in_order(df.where(is_split), max_rows), n_tasks
            )
            block_dfs = (unsplit.blocks, split.blocks)
            leg_tasks = min(2 * len(large_hashes), n_tasks)
            shards = replace(
                unsplit,
                blocks=DataFrame.union(*block_dfs),
                sides=block_dfs,
                leg_tasks=leg_tasks,
            )
            shards = replace(shards, n_split=len(large_hashes))

        depth = max(math.ceil(max_client_rows / max_rows), 1)
        run_rows = 0 if order is None else max_rows
        return replace(
            shards,
            n_rows=n_rows,
            n_clients=n_clients,
            depth=depth,
            order=order,
            run_rows=run_rows,
        )

    def _place_in(self, order: RowOrder) -> Column:
        """Build a non-null sort key that is equal only for interchangeable rows."""
        key_cols = [
            F.col("key"),
            *(
                []
                if self.unique_key
                else [F.xxhash64("vector", "label").alias("content")]
            ),
        ]
        hash_cols = (
            []
            if order.seed is None
            else [F.xxhash64(F.lit(order.seed), *key_cols).alias("draw")]
        )
        return F.struct(*hash_cols, *key_cols)

    def _cut_in_order(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Rank each large client's rows using only the keys, and start a new shard every ``max_rows`` rows.

        Duplicates are collapsed into one row with a count, and may span several shards.
        """
        offset = F.col("copies_before")
        copies = F.col("copies")
        total = F.col("copies_total")
        if self.unique_key:
            df = df.withColumn("copies", F.lit(1))
        else:
            df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        shard_start = F.col("shard") * max_rows
        last_row = offset + copies - 1
        assignments_df = (
            running_totals(
                df.select("client", "key", "copies"), "key", ["copies"], by=["client"]
            )
            .withColumn(
                "shard",
                F.explode(
                    F.sequence(F.floor(offset / max_rows), F.floor(last_row / max_rows))
                ),
            )
            .withColumn(
                "copies",
                F.least(offset + copies, shard_start + max_rows)
                - F.greatest(offset, shard_start),
            )
            .withColumns(
                {"client_rows": total, "n_shards": F.ceil(total / max_rows).cast("int")}
            )
            .select(*_CLIENT_COLUMNS, "key", F.col("shard").cast("int"), "copies")
        )
        # Force a sort-merge join: Spark estimates a vector's size as one number and would broadcast far too much data.
        return join_on(
            df.drop("copies").hint("merge"), assignments_df, ["client", "key"]
        )

    def _shuffled(self, df: DataFrame, n_tasks: int) -> Shards:
        if self.key is None:
            raise ValueError("spreading rows over shards needs a key")
        blocks = self._pack(
            _repartition_by_shard(df, n_tasks).sortWithinPartitions(
                "client", "shard", "key"
            )
        )
        return Shards(blocks, self.bounds, self.width, self.dtype, n_tasks)

    def _pack(self, df: DataFrame) -> DataFrame:
        bounds = self.bounds
        dtype = self.dtype
        has_label = self.label is not None
        block_rows = self._rows_in(_BLOCK_BYTES)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n_blocks = 0
            for batch in batches:
                matrix = bounds.scale(to_matrix(batch["vector"], len(bounds.features)))
                if has_label:
                    matrix = np.column_stack([matrix, batch["label"].to_numpy()])
                copies = batch["copies"].to_numpy()
                for start, end in pairwise(
                    [*find_run_starts(batch["client"], batch["shard"]), len(batch)]
                ):
                    indices = np.repeat(np.arange(start, end), copies[start:end])
                    for offset in range(0, len(indices), block_rows):
                        values = (
                            matrix[indices[offset : offset + block_rows]]
                            .astype(dtype, copy=False)
                            .tobytes()
                        )
                        block = (
                            batch.select(_SHARD_COLUMNS)
                            .slice(start, 1)
                            .append_column("block", [n_blocks])
                        )
                        yield block.append_column("values", [values])
                        n_blocks += 1

        df = df.select(*_SHARD_COLUMNS, "copies", "vector", "label")
        return df.mapInArrow(
            pack_blocks,
            _fields(df, _SHARD_COLUMNS)
            .add("block", LongType())
            .add("values", BinaryType()),
        )


def _repartition_by_shard(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition by shard, placing a client's shards in consecutive partitions to avoid skew from hash collisions."""
    partition_id = F.pmod(bucket(n_tasks, "client") + F.col("shard"), F.lit(n_tasks))
    return df.withColumn("task", partition_id).repartitionById(n_tasks, "task")


def _assign_single_shard(df: DataFrame) -> DataFrame:
    """Assign each client to one shard. Its row count then equals the shard's, so no join is needed to attach it."""
    return df.withColumns(
        {
            "client_rows": F.lit(None).cast("bigint"),
            "n_shards": F.lit(1),
            "shard": F.lit(0),
            "copies": F.lit(1),
        }
    )


def _fields(df: DataFrame, names: tuple[str, ...]) -> StructType:
    return StructType([df.schema[name] for name in names]).toNullable()


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Send blocks to Python in small Arrow batches. Small buffers are reused; large ones are resized and remapped."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BLOCK_BYTES)
    )


def _group_by_shard(
    batches: Iterator[pa.RecordBatch], dtype: str
) -> Iterator[tuple[list, Iterator[np.ndarray]]]:
    """Yield each shard's ``_SHARD_COLUMNS`` values and a lazy iterator over its decoded blocks."""
    blocks = (
        (shard_key, np.frombuffer(values.as_buffer(), dtype))
        for batch in batches
        for *shard_key, values in zip(
            *(batch[name].to_pylist() for name in _SHARD_COLUMNS), batch["values"]
        )
    )
    for shard_key, group in groupby(blocks, key=lambda block: block[0]):
        yield shard_key, (values for _, values in group)


def _unpack(
    batches: Iterator[pa.RecordBatch], width: int, dtype: str, run_rows: int
) -> Iterator[Shard]:
    """Reassemble consecutive blocks into shards, holding one shard in memory at a time."""
    for (client, client_rows, n_shards, shard_id), blocks in _group_by_shard(
        batches, dtype
    ):
        rows = np.concatenate(list(blocks)).reshape(-1, width)
        yield Shard(
            client,
            client_rows or len(rows),
            n_shards,
            shard_id,
            rows,
            shard_id * run_rows,
        )


def _align_blocks(blocks: Iterator[np.ndarray], unit: int) -> Iterator[np.ndarray]:
    """Rechunk blocks into multiples of ``unit`` values, yielding chunks as early as possible and any remainder last."""
    buffer, n_buffered = [], 0
    for values in blocks:
        buffer.append(values)
        n_buffered += len(values)
        if n_buffered >= unit:
            chunk, remainder = np.split(
                np.concatenate(buffer), [n_buffered - n_buffered % unit]
            )
            yield chunk
            buffer, n_buffered = [remainder], len(remainder)
    if n_buffered:
        yield np.concatenate(buffer)


@dataclass(frozen=True)
class Shards:
    """Packed training rows, with operations to map and aggregate over them.

    ``depth`` is the maximum number of shards per client. With an ``order``, shards are contiguous ranges of
    ``run_rows`` rows. While such shards are cached, ``legs[i]`` holds shard ``i`` of the split clients in ``leg_tasks``
    partitions. ``sides`` holds the blocks of the unsplit clients and those of the ``n_split`` split clients.
    """

    blocks: DataFrame
    bounds: Bounds
    width: int
    dtype: str
    n_tasks: int
    n_rows: int | None = None
    n_clients: int | None = None
    depth: int = 1
    order: RowOrder | None = None
    run_rows: int = 0
    legs: tuple[Shards, ...] = ()
    sides: tuple[DataFrame, ...] = ()
    leg_tasks: int = 0
    n_split: int = 0

    @property
    def spark(self) -> SparkSession:
        return self.blocks.sparkSession

    @property
    def _layout(self) -> tuple[int, str, int]:
        return self.width, self.dtype, self.run_rows

    @contextmanager
    def cached(self, legs_only: bool = False) -> Iterator[Shards]:
        """Cache one copy of the blocks on the executors for the duration of the context, for multi-pass workloads.

        Each leg is partitioned once and cached separately, so processing it reads no other leg and shuffles only
        states. Its task count scales with the number of split clients, since a larger table also has more legs to run
        sequentially.
        """
        with ExitStack() as stack:
            if self.legs:
                yield self
            elif not self.sides:
                stack.enter_context(kept(self.blocks))
                yield self
            else:
                unsplit_df, split_df = self.sides
                staged_df = stage(
                    split_df.withColumn("leg", F.col("shard")), partition_by=["leg"]
                )
                stack.callback(release, staged_df)
                leg_dfs = (
                    staged_df.where(F.col("leg") == shard_id).drop("leg")
                    for shard_id in range(self.depth)
                )
                leg_dfs = (
                    _repartition_by_shard(df, self.leg_tasks).sortWithinPartitions(
                        "client", "block"
                    )
                    for df in leg_dfs
                )
                leg_dfs = [stack.enter_context(kept(df)) for df in leg_dfs]
                if not legs_only:
                    stack.enter_context(kept(unsplit_df))
                blocks = reduce(
                    DataFrame.union, (df.drop("task") for df in leg_dfs), unsplit_df
                )
                legs = tuple(
                    replace(self, blocks=df, n_tasks=self.leg_tasks, sides=())
                    for df in leg_dfs
                )
                yield replace(self, blocks=blocks, legs=legs)

    def whole_clients(self) -> Shards:
        """Select the clients that fit in a single shard."""
        blocks = (
            self.sides[0] if self.sides else self.blocks.where(F.col("n_shards") == 1)
        )
        return replace(self, blocks=blocks, sides=())

    def split_clients(self) -> Shards:
        """Select multi-shard clients, partitioned so that once they are cached, ``map_with`` shuffles only states."""
        return replace(
            self,
            blocks=_repartition_by_shard(
                self.blocks.where(F.col("n_shards") > 1), self.n_tasks
            ),
        )

    def first_block(self) -> np.ndarray:
        """Return the first block (about 1 MB of rows) as a sample of typical values."""
        row = self.blocks.select("values").first()
        return np.frombuffer(row["values"] if row else b"", self.dtype).reshape(
            -1, self.width
        )

    def total(self, func: Callable[[Shard], np.ndarray], size: int) -> np.ndarray:
        """Sum ``func(shard)``, a vector of length ``size``, over all shards, pre-aggregating within each task."""
        layout = self._layout
        return sum_vectors(
            self.blocks,
            lambda blocks: map(func, _unpack(blocks, *layout)),
            size,
            self.n_tasks,
        )

    def map(self, func: Callable[[Shard], np.ndarray]) -> DataFrame:
        """Apply ``func`` to each shard and return one row per shard.

        The output columns are ``client``, ``client_rows``, ``n_shards``, ``shard``, ``shard_rows`` and ``result``.
        """
        layout = self._layout
        schema = self._result_schema()
        arrow_schema = to_arrow_schema(schema)

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _unpack(batches, *layout):
                yield _result_row(shard, func(shard), arrow_schema)

        return self.blocks.mapInArrow(map_shards, schema)

    def map_with(
        self, states_df: DataFrame, func: Callable[[Shard, np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Like ``map``, for shards with a ``state`` vector in ``states_df``, matched on ``client`` and ``shard``.

        Intended for use on ``split_clients`` and ``legs``.
        """
        layout = self._layout
        schema = self._result_schema()
        arrow_schema = to_arrow_schema(schema)

        def map_shard(blocks: pa.Table, state: pa.Table) -> pa.Table:
            if not len(blocks) or not len(state):
                return arrow_schema.empty_table()
            (shard,) = _unpack(iter(blocks.sort_by("block").to_batches()), *layout)
            result = func(shard, np.array(state["state"][0].values))
            return pa.table(_result_row(shard, result, arrow_schema))

        keys = ("task", "client", "shard")
        state_keys = ("for_task", "for_client", "for_shard")
        states_df = (
            _repartition_by_shard(states_df, self.n_tasks)
            .select(*keys, "state")
            .toDF(*state_keys, "state")
        )
        cogrouped = self.blocks.groupBy(*keys).cogroup(states_df.groupBy(*state_keys))
        return cogrouped.applyInArrow(map_shard, schema)

    def fold(
        self,
        start: Callable[[Shard], np.ndarray],
        func: Callable[[Shard, np.ndarray], np.ndarray],
    ) -> pa.Table:
        """Fold over each shard of a leg, and collect ``client``, ``n_shards``, ``client_rows`` and the final ``state``.

        ``func`` receives consecutive chunks aligned to ``order.unit``, so no task holds an entire shard in memory.
        """
        (width, dtype, run_rows), unit, schema = (
            self._layout,
            self.order.unit,
            self._result_schema(),
        )
        arrow_schema = to_arrow_schema(schema)

        def fold_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (*client_fields, shard_id), blocks in _group_by_shard(batches, dtype):
                state, first_row = None, shard_id * run_rows
                for values in _align_blocks(blocks, unit * width):
                    chunk = Shard(
                        *client_fields, shard_id, values.reshape(-1, width), first_row
                    )
                    state = func(chunk, start(chunk) if state is None else state)
                    first_row += len(chunk.rows)
                yield _result_row(chunk, state, arrow_schema)

        results_df = self.blocks.mapInArrow(fold_shards, schema)
        with _limit_arrow_batch_size(self.spark):
            return results_df.select(
                "client", "n_shards", "client_rows", F.col("result").alias("state")
            ).toArrow()

    def to_every_shard(self, states_df: DataFrame) -> DataFrame:
        """Replicate each client's row per shard, exploding in two stages if the fan-out exceeds ``MAX_COPIES``."""
        last_shard = F.col("n_shards") - 1
        if self.depth <= MAX_COPIES:
            return states_df.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), last_shard))
            )
        stride = math.isqrt(self.depth)
        first_shard = F.col("first")
        return (
            states_df.withColumn(
                "first", F.explode(F.sequence(F.lit(0), last_shard, F.lit(stride)))
            )
            .repartition(stride, "client", "first")
            .withColumn(
                "shard",
                F.explode(
                    F.sequence(
                        first_shard, F.least(first_shard + stride - 1, last_shard)
                    )
                ),
            )
            .drop("first")
        )

    def _result_schema(self) -> StructType:
        return (
            _fields(self.blocks, _SHARD_COLUMNS)
            .add("shard_rows", LongType())
            .add("result", ArrayType(DoubleType()))
        )


def _result_row(shard: Shard, result: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    row = (
        shard.client,
        shard.client_rows,
        shard.n_shards,
        shard.number,
        len(shard.rows),
        np.float64(result),
    )
    return pa.record_batch([[value] for value in row], schema)


def mean_by_client(results_df: DataFrame, output: str = "result") -> DataFrame:
    """Average each client's shard results, weighted by row count."""
    return results_df.groupBy(*_CLIENT_COLUMNS).agg(
        mean_vector(F.col("result"), F.col("shard_rows")).alias(output)
    )


def with_client_states(results_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Join each client's ``state`` to a DataFrame with one row per client."""
    return join_on(results_df, states_df.select("client", "state"), ["client"])
