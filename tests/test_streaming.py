"""Streaming results must match batch results despite out-of-order rows, restarts and a replayed micro-batch."""

from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tests.compare import assert_same_rows, columns, run_sql
from tests.csv_folders import write_csv_folder, with_original_ids
from weirwatch import cli
from weirwatch.plans.flow_inputs import read_flows, fit_flow_bounds
from weirwatch.sources.model_store import load_bounds, load_model
from weirwatch.sources.tables import stream_folder
from weirwatch.streaming import (
    file_scoring_sql,
    flow_monitoring,
    flow_monitoring_sql,
    online_learning,
)


@pytest.fixture(scope="module")
def detector(spark, small_dir):
    return load_model(spark, small_dir, "flow_ae")


def make_shuffled_batches(data_dir: str, table: str) -> list[pa.Table]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 3
        )
    ]


@pytest.fixture
def replay(spark, odd_dir, tmp_path: Path):
    """Stream a table in batches, one query run per batch, simulating a crash just before the second run commits."""

    def run(
        table: str,
        start_query: Callable[[DataFrame, str], StreamingQuery],
        batches=None,
    ) -> str:
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        input_dir.mkdir()
        for batch_id, batch in enumerate(
            batches or make_shuffled_batches(odd_dir, table)
        ):
            pq.write_table(batch, input_dir / f"{batch_id}.parquet")
            start_query(
                stream_folder(spark, str(input_dir), table), str(output_dir)
            ).awaitTermination()
            if batch_id == 1:
                for name in ("1", ".1.crc"):
                    (output_dir / "progress" / "commits" / name).unlink()
        return str(output_dir)

    return run


def test_alerts_match_batch_query(spark, odd_dir, replay, detector):
    output_dir = replay(
        "flows", lambda flows, path: flow_monitoring.start_alerts(flows, detector, path)
    )
    expected = run_sql(odd_dir, flow_monitoring_sql.STREAM_FLOW_ALERTS)
    assert_same_rows(flow_monitoring.read_alerts(spark, output_dir), expected)


def test_episodes_match_batch_query(spark, odd_dir, replay, detector):
    output_dir = replay(
        "flows",
        lambda flows, path: flow_monitoring.start_episodes(flows, detector, path),
    )
    expected = run_sql(odd_dir, flow_monitoring_sql.STREAM_ALERT_EPISODES)
    assert max(expected["n_alerts"].to_pylist()) > 2
    assert_same_rows(flow_monitoring.episode_table(spark, output_dir).read(), expected)


MINUTE, DAY = 60_000_000, 86_400_000_000


@pytest.mark.parametrize(
    ("arrivals", "expected"),
    [
        pytest.param(
            [[-5 * MINUTE], [15 * MINUTE, 25 * MINUTE + 1], [5 * MINUTE]],
            [(-5 * MINUTE, 15 * MINUTE, 3), (25 * MINUTE + 1, 25 * MINUTE + 1, 1)],
            id="joins two across midnight",
        ),
        pytest.param(
            [range(0, 4 * DAY + 1, 10 * MINUTE), [-9 * DAY], [-MINUTE]],
            [(-9 * DAY, -9 * DAY, 1), (-MINUTE, 4 * DAY, 4 * 144 + 2)],
            id="extends one that ends days later",
        ),
    ],
)
def test_late_alert_updates_stored_episodes(
    spark, odd_dir, replay, detector, arrivals, expected
):
    flow = pq.read_table(f"{odd_dir}/flows.parquet").slice(0, 1)
    midnight = 20_000 * DAY

    def make_batch(offsets) -> pa.Table:
        timestamps = pa.array(
            [midnight + offset for offset in offsets], flow["started_at"].type
        )
        return flow.take([0] * len(offsets)).set_column(2, "started_at", timestamps)

    batches = [make_batch(offsets) for offsets in arrivals]
    output_dir = replay(
        "flows",
        lambda flows, path: flow_monitoring.start_episodes(
            flows, detector, path, threshold=0
        ),
        batches,
    )
    episodes = flow_monitoring.episode_table(spark, output_dir).read()
    actual = episodes.select(
        F.unix_micros("first_at") - midnight,
        F.unix_micros("last_at") - midnight,
        "n_alerts",
    )
    assert sorted(actual.collect()) == expected


def test_hourly_metrics_match_batch_query(spark, odd_dir, replay, detector):
    output_dir = replay(
        "flows",
        lambda flows, path: flow_monitoring.start_hourly_metrics(flows, detector, path),
    )
    expected = run_sql(odd_dir, flow_monitoring_sql.STREAM_HOURLY_SENSOR_METRICS)
    assert_same_rows(flow_monitoring.read_hourly_metrics(spark, output_dir), expected)


def test_bounds_match_batch_query(spark, odd_dir, replay):
    output_dir = replay("flows", flow_monitoring.start_bounds)
    expected = run_sql(odd_dir, flow_monitoring_sql.STREAM_MINMAX_BOUNDS)
    assert_same_rows(flow_monitoring.bounds_table(spark, output_dir).read(), expected)
    assert load_bounds(spark, f"{output_dir}/bounds") == fit_flow_bounds(
        read_flows(spark, odd_dir)
    )


def test_watch_files_matches_batch_query(spark, odd_dir, tmp_path):
    folder = write_csv_folder(odd_dir, "flow_files", "sensor_id", tmp_path)
    argv = [
        "watch-files",
        folder,
        "--output",
        str(tmp_path / "out"),
        "--model",
        odd_dir,
        "--model-name",
        "flow_ae",
    ]
    file_results = with_original_ids(cli.run(lambda: spark, argv)).drop(
        "file_name", "received_at"
    )
    assert_same_rows(
        file_results, run_sql(odd_dir, file_scoring_sql.STREAM_FLOW_FILES_SCORING)
    )


def test_online_learning_reduces_error_and_recovers_from_failure(
    spark, replay, detector, tmp_path, monkeypatch
):
    output_dir = replay(
        "flows",
        lambda flows, path: online_learning.start_online_autoencoder(
            flows, detector, path
        ),
    )
    scores = online_learning.score_table(spark, output_dir).read()
    means = scores.groupBy("batch_id").agg(
        F.avg("error"), F.avg("starting_error"), F.count("*")
    )
    by_batch = columns(means, "batch_id")
    assert by_batch["count(1)"].tolist() == [320] * 3
    assert by_batch["avg(error)"][0] == by_batch["avg(starting_error)"][0]
    assert (by_batch["avg(error)"][1:] < by_batch["avg(starting_error)"][1:]).all()

    def save_or_fail(
        spark, model, path, progress, original_save=online_learning.save_model
    ):
        if progress["batch_id"] == 1:
            raise OSError("disk full")
        original_save(spark, model, path, progress)

    def run_stream() -> None:
        flows = stream_folder(
            spark, str(tmp_path / "inbox"), "flows", files_per_batch=1
        )
        online_learning.start_online_autoencoder(
            flows, detector, str(tmp_path / "again")
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(online_learning, "save_model", save_or_fail)
        run_stream()
    run_stream()
    assert_same_rows(
        online_learning.score_table(spark, str(tmp_path / "again")).read(), scores
    )
    assert (
        load_model(spark, f"{tmp_path}/again/model").weights
        == load_model(spark, f"{output_dir}/model").weights
    ).all()


def test_online_learning_batches_by_time_regardless_of_file_layout(
    spark, small_dir, tmp_path
):
    scores = online_learning.stream_online_autoencoder(spark, small_dir)
    batches = [batch for _, batch in scores.toPandas().groupby("batch_id")]
    assert [(batch["error"] == batch["starting_error"]).all() for batch in batches] == [
        True,
        False,
        False,
    ]
    assert all(
        a["received_at"].max() < b["received_at"].min() for a, b in pairwise(batches)
    )
    assert_same_rows(
        scores.select("flow_id"), read_flows(spark, small_dir).select("flow_id")
    )

    for table_path in Path(small_dir).glob("model_*.parquet"):
        pq.write_table(pq.read_table(table_path), tmp_path / table_path.name)
    read_flows(spark, small_dir).repartition(70).write.parquet(
        str(tmp_path / "flows.parquet")
    )
    assert_same_rows(
        online_learning.stream_online_autoencoder(spark, str(tmp_path)), scores
    )
