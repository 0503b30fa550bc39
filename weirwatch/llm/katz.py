"""Score documents with a Katz backoff language model trained on a full corpus.

The model is stored as one partitioned table per n-gram order and is never broadcast or collected. Documents are
batched into blocks. For each order, every block sends its distinct n-grams to the shards that own them and receives
counts and backoff weights. An n-gram therefore costs one entry per block regardless of its frequency, and the words
following a frequent context are spread across shards according to its count. During training, a single payload serves
as both the partial counts and the lookup request.

For trigrams and above, a table is as large as the corpus. Its shards are processed in a few sequential waves so that
the full table and a full copy in shuffle files never exist at the same time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm.arrays import lengths_to_offsets, reduce_rows, to_list_array
from weirwatch.llm.frames import (
    LARGE_ROW_OPTIONS,
    eager_shuffle_cleanup,
    materialize,
    task_count,
)
from weirwatch.llm.ngram_blocks import Block, tokenise
from weirwatch.llm.ngram_shards import OrderMetadata, Shard, good_turing_discounts
from weirwatch.llm.parcels import pack_columns, unpack
from weirwatch.llm.texts import slice_by_bytes, sanitize_text
from weirwatch.runtime import release, stage_parts
from weirwatch.sources.folders import Folder

ADDITIVE_SMOOTHING = 0.1
_PAYLOAD_SCHEMA = "block bigint, shard int, parcel binary"
_SHARD_TABLE_SCHEMA = "shard int, parcel binary"
_SETTINGS_FILE = "model.json"
_MAX_WAVES = 8

Waves = Iterable[tuple[range, DataFrame]]


@dataclass(frozen=True)
class KatzConfig:
    """Training settings for a Katz backoff model.

    Counts up to ``max_discounted`` get Good-Turing discounts. For trigrams and above, singletons make up most of a
    table but carry little information, so they are pruned and their probability mass goes to the backoff unless
    ``keep_singletons`` is set. ``block_bytes`` and ``shard_tokens`` bound task memory and do not affect results.
    """

    order: int = 3
    max_discounted: int = 5
    keep_singletons: bool = False
    block_bytes: int = 8 << 20
    shard_tokens: int = 2_000_000


@dataclass(frozen=True)
class KatzModel:
    """A trained model with one ``OrderMetadata`` and one shard table per n-gram order.

    The probability mass discounted from unigrams is split evenly among ``vocabulary`` unseen words, assuming as many
    unseen words as observed ones.
    """

    levels: tuple[OrderMetadata, ...]
    tables: tuple[DataFrame, ...]
    vocabulary: int

    def save(self, path: str) -> None:
        """Write the tables to a new folder, partitioned by order. Settings are written last as a commit marker."""
        for level, table in zip(self.levels, self.tables, strict=True):
            table.write.options(**LARGE_ROW_OPTIONS).parquet(
                f"{path}/order={level.order}"
            )
        settings = {
            "levels": [asdict(level) for level in self.levels],
            "vocabulary": self.vocabulary,
        }
        Folder(self.tables[0].sparkSession, path).create(
            _SETTINGS_FILE, json.dumps(settings).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        settings = json.loads(Folder(spark, path).read(_SETTINGS_FILE))
        levels = tuple(OrderMetadata(**level) for level in settings["levels"])
        tables = tuple(
            spark.read.parquet(f"{path}/order={level.order}") for level in levels
        )
        return cls(levels, tables, settings["vocabulary"])


def fit_and_score(
    docs: DataFrame,
    learn: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: KatzConfig = KatzConfig(),
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows where ``learn`` is true (all by default) and return the model and scores for every row.

    Scores match ``score_katz`` but reuse intermediate results from training. Duplicate rows are counted once per
    occurrence. A model with no training data scores every row as zero.
    """
    if settings.order < 1:
        raise ValueError(f"the order must be at least 1, not {settings.order}")
    blocks = _build_blocks(
        docs,
        F.lit(True) if learn is None else learn,
        id_col,
        text_col,
        settings.block_bytes,
    )
    # A document of n tokens has n unigrams, n bigrams, and one fewer n-gram at each higher order.
    lengths = blocks.select(F.inline(F.arrays_zip("lengths", "learn"))).filter("learn")
    ngrams_per_doc = (
        F.greatest(F.col("lengths") - max(order - 1, 0), F.lit(0))
        for order in range(settings.order)
    )
    ngram_totals = [
        total or 0 for total in lengths.agg(*map(F.sum, ngrams_per_doc)).first()
    ]
    n_shards = task_count(docs, ngram_totals[0], settings.shard_tokens)

    model = KatzModel((), (), 0)
    for order, n_occurrences in enumerate(ngram_totals, 1):
        level = OrderMetadata(
            order,
            n_shards,
            ngram_totals[0],
            1 if order <= 2 or settings.keep_singletons else 2,
        )
        level, table, n_distinct, positions = _fit_order(
            blocks, model, level, n_occurrences, settings.max_discounted
        )
        model = KatzModel(
            (*model.levels, level),
            (*model.tables, table),
            model.vocabulary or n_distinct,
        )
        answers = _resolve_lookups(
            positions, table, with_rows=order < settings.order, located=True
        )
        if order < settings.order:
            blocks = _advance_blocks(blocks, answers, level)
    return model, _score_blocks(blocks, answers, model, id_col)


def score_katz(
    docs: DataFrame,
    model: KatzModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = KatzConfig.block_bytes,
) -> DataFrame:
    """Return the ID, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text has only the
    end token. Words are identified by a 63-bit hash, and ``n_known`` counts the tokens seen in training. ``score`` is
    the text's log10 probability, and ``base_score`` is the same under a unigram model smoothed with
    ``ADDITIVE_SMOOTHING``. Duplicate rows and null IDs are preserved. Other columns are not read.
    """
    blocks = _build_blocks(docs, F.lit(False), id_col, text_col, block_bytes)
    for level in model.levels[:-1]:
        blocks = _advance_blocks(blocks, _look_up_ngrams(blocks, model, level), level)
    return _score_blocks(
        blocks, _look_up_ngrams(blocks, model, model.levels[-1]), model, id_col
    )


def _build_blocks(
    docs: DataFrame, learn: Column, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Tokenise and pack whole documents into blocks, one row per block.

    The ``answers`` column starts empty and accumulates the lookup results from all shards for each processed order.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        sanitize_text(text_col),
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, train_mask, text in (
            batch[rows].columns
            for batch in batches
            for rows in slice_by_bytes(batch[2], block_bytes)
        ):
            lengths, codes, hashes = tokenise(text)
            list_columns = [
                to_list_array(values, np.array([0, len(ids)]))
                for values in (ids, train_mask, lengths)
            ]
            columns = [*list_columns, [pack_columns(codes)], [pack_columns(hashes)]]
            yield pa.record_batch(
                columns, ["ids", "learn", "lengths", "codes", "hashes"]
            )
        # The Python worker is reused, so release pooled Arrow memory that later stages do not need.
        pa.default_memory_pool().release_unused()

    ids_field = f"ids array<{texts.schema['id'].dataType.simpleString()}>"
    blocks = texts.mapInArrow(
        pack_blocks,
        f"{ids_field}, learn array<boolean>, lengths array<bigint>, codes binary, hashes binary",
    )
    answers = F.array().cast("array<array<struct<shard int, parcel binary>>>")
    return materialize(
        blocks.withColumns(
            {"block": F.monotonically_increasing_id(), "answers": answers}
        ),
        **LARGE_ROW_OPTIONS,
    )


def _map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to one block at a time, so that a task holds at most one unpacked block in memory."""
    return blocks.mapInArrow(
        lambda batches: (func(b[i : i + 1]) for b in batches for i in range(len(b))),
        schema,
    )


def _replay_block_states(
    row: pa.RecordBatch,
    levels: Sequence[OrderMetadata],
    n_unseen_words: int | None = None,
) -> Iterator[Block]:
    """Yield a row's block in its initial state, then the same object after applying each order's lookup results."""
    token_arrays = (unpack(row[name][0].as_py())[0] for name in ("codes", "hashes"))
    block = Block(row["lengths"].flatten().to_numpy(), *token_arrays, n_unseen_words)
    yield block
    for level, answers in zip(levels, row["answers"][0], strict=False):
        block.take_in(
            level, [(answer["shard"], answer["parcel"]) for answer in answers.as_py()]
        )
        yield block


def _plan_waves(df: DataFrame, level: OrderMetadata, n_tasks: int) -> list[range]:
    """Split tasks into waves, rounding the wave size up to a multiple of the core count."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    wave_size = n_cores * math.ceil(
        n_tasks / n_cores / (_MAX_WAVES if level.order > 2 else 1)
    )
    return [
        range(start, min(start + wave_size, n_tasks))
        for start in range(0, n_tasks, wave_size)
    ]


def _send(
    blocks: DataFrame,
    model: KatzModel,
    level: OrderMetadata,
    parcels: Callable[[Block, np.ndarray], Iterable[tuple[int, bytes]]],
) -> Waves:
    """Yield the payloads of all blocks, one wave at a time. Each wave is released when the next is requested."""
    levels = model.levels

    def build_payloads(row: pa.RecordBatch) -> pa.RecordBatch:
        *_, block = _replay_block_states(row, levels)
        shards, payloads = zip(
            *parcels(block, row["learn"].flatten().to_numpy(zero_copy_only=False)),
            strict=True,
        )
        columns = [
            pa.repeat(row["block"][0], len(shards)),
            pa.array(shards, pa.int32()),
            pa.array(payloads),
        ]
        return pa.record_batch(columns, ["block", "shard", "parcel"])

    payloads_df = _map_blocks(blocks.drop("ids"), build_payloads, _PAYLOAD_SCHEMA)
    waves = _plan_waves(blocks, level, level.n_shards)
    wave_index = F.floor(F.col("shard") / len(waves[0]))
    parts = (
        stage_parts(payloads_df, wave_index, len(waves), **LARGE_ROW_OPTIONS)
        if len(waves) > 1
        else [payloads_df]
    )
    for wave, part in zip(waves, parts, strict=True):
        yield wave, part
        release(part)


def _group_by_shard(df: DataFrame, wave: range) -> GroupedData:
    return (
        df.filter(F.col("shard").between(wave[0], wave[-1]))
        .repartitionById(len(wave), "shard")
        .groupBy("shard")
    )


def _fit_order(
    blocks: DataFrame,
    model: KatzModel,
    level: OrderMetadata,
    n_occurrences: int,
    max_discounted: int,
) -> tuple[OrderMetadata, DataFrame, int, Waves]:
    """Fit the model's next n-gram order.

    Returns the fitted metadata, the shard table, the number of stored n-grams, and the positions of each block's
    n-grams within the shards.
    """
    lower_level = model.levels[-1] if model.levels else None

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        shard, counts, positions = Shard.tally(
            [payload.as_buffer() for payload in partial_counts["parcel"]],
            level,
            lower_level,
        )
        counts_of_counts = np.bincount(
            np.minimum(counts, max_discounted + 2), minlength=max_discounted + 3
        )[1:-1]
        return pa.table(
            {
                "block": [None, *partial_counts["block"].to_pylist()],
                "shard": pa.repeat(partial_counts["shard"][0], 1 + len(positions)),
                "parcel": [shard.parcel(), *positions],
                "summary": [
                    np.array([len(shard.counts), counts.sum(), *counts_of_counts]),
                    *[None] * len(positions),
                ],
            }
        )

    counts_by_wave = {}
    positions_by_wave = {}
    summary = F.col("summary")
    for wave, partial_counts in _send(
        blocks, model, level, lambda block, learn: block.tallies(level, learn)
    ):
        merged = _group_by_shard(partial_counts, wave).applyInArrow(
            merge_counts, f"{_PAYLOAD_SCHEMA}, summary array<bigint>"
        )
        with eager_shuffle_cleanup(blocks.sparkSession):
            counts_by_wave[wave], positions_by_wave[wave] = stage_parts(
                merged, summary.isNull(), 2, **LARGE_ROW_OPTIONS
            )
    sums = (F.sum(summary[i]) for i in range(max_discounted + 3))
    totals = (
        reduce(DataFrame.union, counts_by_wave.values())
        .agg(F.max(summary[0]), *sums)
        .first()
    )
    stride, n_distinct, n_counted, *counts_of_counts = (total or 0 for total in totals)
    # N-grams that the blocks skipped contain a lower-order singleton, so they must be singletons too.
    counts_of_counts[0] += n_occurrences - n_counted
    fitted_level = replace(
        level, discounts=good_turing_discounts(counts_of_counts), stride=max(stride, 1)
    )
    return (
        fitted_level,
        _compute_backoff_weights(counts_by_wave, fitted_level),
        n_distinct,
        positions_by_wave.items(),
    )


def _compute_backoff_weights(
    counts_by_wave: dict[range, DataFrame], level: OrderMetadata
) -> DataFrame:
    """Compute each context's backoff weight, aggregating probability mass in Spark for contexts that span shards."""

    def extract_cross_shard_masses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            Shard.read(payload.as_py())
            for batch in batches
            for payload in batch["parcel"]
        ):
            first_shard, span = level.homes(shard.contexts, shard.totals)
            yield pa.record_batch(
                shard.masses(level) | {"home": first_shard, "span": span}
            ).filter(span > 1)

    def add_weights(
        key: tuple[pa.Scalar], shard_table: pa.Table, mass_table: pa.Table
    ) -> pa.Table:
        masses = {name: mass_table[name].to_numpy() for name in mass_table.column_names}
        shard = Shard.read(*shard_table["parcel"].to_pylist()).with_weights(
            level, masses
        )
        return pa.table({"shard": pa.repeat(key[0], 1), "parcel": [shard.parcel()]})

    schema = "context bigint, total bigint, stored bigint, freed double, covered double, home bigint, span bigint"
    cross_shard_masses = materialize(
        reduce(DataFrame.union, counts_by_wave.values())
        .mapInArrow(extract_cross_shard_masses, schema)
        .groupBy("context", "total", "home", "span")
        .agg(*(F.sum(name).alias(name) for name in ("stored", "freed", "covered")))
        .withColumn(
            "shard", F.explode(F.sequence("home", F.col("home") + F.col("span") - 1))
        )
        .withColumn("shard", (F.col("shard") % level.n_shards).cast("int"))
    )
    weighted = []
    for wave, counts_df in counts_by_wave.items():
        shards = _group_by_shard(counts_df.drop("block", "summary"), wave).cogroup(
            _group_by_shard(cross_shard_masses, wave)
        )
        weighted.append(
            materialize(
                shards.applyInArrow(add_weights, _SHARD_TABLE_SCHEMA),
                **LARGE_ROW_OPTIONS,
            )
        )
        release(counts_df)
    release(cross_shard_masses)
    return reduce(DataFrame.union, weighted)


def _look_up_ngrams(
    blocks: DataFrame, model: KatzModel, level: OrderMetadata
) -> list[DataFrame]:
    """Look up every block's n-grams in the trained model's table for one order."""
    requests = _send(blocks, model, level, lambda block, _: block.requests(level))
    return _resolve_lookups(
        requests,
        model.tables[level.order - 1],
        with_rows=level.order < len(model.levels),
        located=False,
    )


def _resolve_lookups(
    request_waves: Waves, table: DataFrame, with_rows: bool, located: bool
) -> list[DataFrame]:
    """Return one DataFrame of lookup results per wave of requests.

    If ``located`` is true, the requests already hold the shard positions found during counting.
    """

    def look_up_in_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = Shard.read(*shard_table["parcel"].to_pylist())
        payloads = (payload.as_py() for payload in requests["parcel"])
        answers = shard.answers(
            payloads if located else shard.locate(payloads), with_rows
        )
        return requests.set_column(2, "parcel", pa.array(answers, pa.binary()))

    results = []
    for wave, requests in request_waves:
        cogrouped = _group_by_shard(
            requests.select("block", "shard", "parcel"), wave
        ).cogroup(_group_by_shard(table, wave))
        results.append(
            materialize(
                cogrouped.applyInArrow(look_up_in_shard, _PAYLOAD_SCHEMA),
                **LARGE_ROW_OPTIONS,
            )
        )
        release(requests)
    return results


def _attach_lookup_results(
    blocks: DataFrame, answers: Sequence[DataFrame], level: OrderMetadata
) -> Iterator[DataFrame]:
    """Yield each wave of blocks with this order's lookup results appended, using one task per block."""
    # A block ID holds its source partition ID in the upper bits and its row index in the lower 33 bits.
    partition_id = F.shiftright("block", 33)
    row_index = F.col("block") % 2**33
    n_partitions, blocks_per_partition = (
        1 + (last or 0)
        for last in blocks.agg(F.max(partition_id), F.max(row_index)).first()
    )

    def repartition_by_block(df: DataFrame, wave: range) -> DataFrame:
        df = df.filter(F.col("block").between(wave.start << 33, (wave.stop << 33) - 1))
        df = df.withColumn(
            "task", (partition_id * blocks_per_partition + row_index).cast("int")
        )
        return df.repartitionById(len(wave) * blocks_per_partition, "task")

    payloads = F.collect_list(F.struct("shard", "parcel")).alias("parcels")
    for wave in _plan_waves(blocks, level, n_partitions):
        block_results = (
            repartition_by_block(reduce(DataFrame.union, answers), wave)
            .groupBy("task")
            .agg(payloads)
        )
        joined = repartition_by_block(blocks, wave).join(
            block_results.hint("merge"), "task"
        )
        yield joined.withColumn(
            "answers", F.array_append("answers", F.sort_array("parcels"))
        ).drop("task", "parcels")


def _advance_blocks(
    blocks: DataFrame, answers: Sequence[DataFrame], level: OrderMetadata
) -> DataFrame:
    """Append a non-final order's lookup results to the blocks and clear the word hashes, which only unigrams need."""
    without_hashes = blocks.withColumn(
        "hashes", F.lit(pack_columns(np.zeros(0, np.int64)))
    )
    updated_blocks = materialize(
        reduce(DataFrame.union, _attach_lookup_results(without_hashes, answers, level)),
        **LARGE_ROW_OPTIONS,
    )
    release(blocks, *answers)
    return updated_blocks


def _score_blocks(
    blocks: DataFrame, answers: Sequence[DataFrame], model: KatzModel, id_col: str
) -> DataFrame:
    levels = model.levels
    vocab_size = model.vocabulary
    train_tokens = model.levels[0].train_tokens

    def score_unigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
        counts = block.token_counts()
        log_probs = np.log10(
            (counts + ADDITIVE_SMOOTHING)
            / (train_tokens + ADDITIVE_SMOOTHING * (vocab_size + 1))
        )
        return np.diff(lengths_to_offsets(counts > 0)[block.offsets]), reduce_rows(
            np.add, log_probs, block.offsets
        )

    def score_block(row: pa.RecordBatch) -> pa.RecordBatch:
        for order, block in enumerate(
            _replay_block_states(row, levels, max(vocab_size, 1))
        ):
            if order == 1:
                n_known, base_scores = score_unigrams(block)
        return pa.record_batch(
            {
                "id": row["ids"].flatten(),
                "n_tokens": np.diff(block.offsets),
                "n_known": n_known,
                "train_tokens": np.full(len(block.offsets) - 1, train_tokens),
                "base_score": base_scores,
                "score": reduce_rows(np.add, block.log_probabilities, block.offsets),
            }
        )

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    schema = f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scores = [
        materialize(_map_blocks(wave_df, score_block, schema))
        for wave_df in _attach_lookup_results(blocks, answers, levels[-1])
    ]
    release(blocks, *answers)
    return reduce(DataFrame.union, scores).withColumnRenamed("id", id_col)
