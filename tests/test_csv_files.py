"""Tests for reading CSV directories and running CLI jobs on CSV input."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import run_sql
from tests.csv_folders import write_csv
from weirwatch import cli
from weirwatch.plans import heart_classification, heart_screening_sql
from weirwatch.plans.flow_inputs import read_flow_csv
from weirwatch.sources.tables import read_table


def test_read_flow_csv_rejects_file_with_missing_column(spark, tmp_path):
    for name, content in {
        "a": "x,y\n1,2\n",
        "b": "x, y\n3,4\n",
        "c": "x\n5\n",
        "empty": "",
    }.items():
        (tmp_path / f"{name}.csv").write_text(content)
    with pytest.raises(ValueError, match="c.csv': 'missing_name'"):
        read_flow_csv(spark, str(tmp_path))


def test_read_flow_csv_keeps_column_present_in_minority_of_files(spark, tmp_path):
    for name, content in {
        "a": "x,Label\n1,u\n",
        "b": "x,Label\n2,v\n",
        "c": "x,y,Label\n3,4,w\n",
    }.items():
        (tmp_path / f"{name}.csv").write_text(content)
    actual = read_flow_csv(spark, str(tmp_path)).select("x", "y", "label").collect()
    assert sorted(actual) == [("1", None, "u"), ("2", None, "v"), ("3", "4", "w")]


def test_heart_commands_run_on_csv_without_id_columns(spark, odd_dir, tmp_path):
    exams = pq.read_table(f"{odd_dir}/heart_exams.parquet").drop_columns(
        ["exam_id", "clinic_id"]
    )
    rows = [list(row.values())[::-1] for row in exams.to_pylist()]
    path = write_csv(
        tmp_path / "exams.csv",
        [f" {name}\t" for name in reversed(exams.column_names)],
        rows,
    )

    def run_command(*argv):
        return dict(
            cli.run(lambda: spark, [argv[0], path, *map(str, argv[1:])]).collect()
        )

    expected = heart_classification.heart_logistic_job(spark, odd_dir).first().asDict()
    assert run_command(
        "classify-exams", "--output", tmp_path / "logistic"
    ) == pytest.approx(expected)
    (expected,) = run_sql(
        odd_dir, heart_screening_sql.HEART_EVALUATE_SAVED_JOB
    ).to_pylist()
    assert run_command(
        "evaluate-saved", "--model", odd_dir, "--model-name", "heart_ae"
    ) == pytest.approx(expected)

    metrics = run_command(
        "federate-clinics", "--output", tmp_path / "federated", "--rounds", 2
    )
    assert metrics["n_clients"] == 10
    assert run_command("evaluate-saved", "--model", tmp_path / "federated/model")[
        "mse"
    ] == pytest.approx(metrics["mse"])
