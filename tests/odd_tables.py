"""Small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from weirwatch.sources.tables import FLOW_FILE_COLUMNS, FLOW_MEASURES, HEART_COLUMNS

START = datetime(2025, 3, 3, 22, 30, tzinfo=timezone.utc)
HOT_SENSOR = 7
TINY_SIZES = (512, 8, 32, 4, 32, 8, 512, 64)

INVALID_CELLS = (
    None,
    "",
    " \t",
    "n/a",
    "?",
    "1,5",
    "0x10",
    "12 ms",
    "NaN",
    " nan ",
    "overrun; " * 400,
)
EDGE_CASE_NUMBERS = (" 1 ", "\t1\t", "+1", "1.", ".5", "1e0", "-0")
EXTREME_VALUE_CELLS = ("Infinity", "-inf", "+INF", "1e400", "2e10", "-3.5E10")
EDGE_CASE_LABELS = (
    None,
    "",
    " ",
    "NaN",
    "benign",
    "BENIGN\t",
    "BENIGN\u00a0",
    "B-E-N-I-G-N",
    "SONDEO_RÁPIDO",
    "OTHER",
)


def build_tables(models_dir: str) -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    rows = {
        "flows": make_flow_rows(rng),
        "heart_exams": make_exam_rows(rng),
        "flow_files": make_file_rows(
            "sensor_id",
            FLOW_FILE_COLUMNS,
            lambda: [*make_flow_cells(rng, False), "BENIGN"],
        ),
        "heart_files": make_file_rows(
            "clinic_id", HEART_COLUMNS, lambda: make_exam_cells(rng)
        ),
        "digit_images": make_image_rows(rng),
        "weight_uploads": make_upload_rows(rng),
    }
    tables = {
        name: pa.Table.from_pylist(
            rows[name], pq.read_schema(f"{models_dir}/{name}.parquet")
        )
        for name in rows
    }
    for name in ("model_inputs", "model_layers", "model_tensors"):
        tables[name] = pq.read_table(f"{models_dir}/{name}.parquet")
    return tables


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_flow_cells(rng: np.random.Generator, is_attack: bool) -> list[str]:
    defaults = {
        "ip_proto": 6,
        "fwd_ttl": 64,
        "bwd_ttl": 60,
        "ack_flag": 1,
        "syn_flag": 1,
        "fwd_bulk_bytes": 0,
    }
    defaults |= {"fwd_init_window": 29200, "bwd_init_window": 28960, "dst_port": 443}
    cells = []
    for name in FLOW_MEASURES:
        if name in defaults:
            cells.append(defaults[name])
        elif name.endswith(("_flag", "_ratio", "_retransmits")):
            cells.append(int(rng.random() < (0.5 if is_attack else 0.1)))
        else:
            cells.append(
                round(
                    rng.uniform(0, 900 if is_attack and rng.random() < 0.3 else 150), 2
                )
            )
    return [str(cell) for cell in cells]


def make_flow_rows(rng: np.random.Generator) -> list[dict]:
    rows = []
    for i in range(900):
        is_attack = i % 4 == 0
        is_mislabelled = i % 11 == 0
        started_at = START + timedelta(minutes=5 * int(rng.integers(0, 700)))
        row = {
            "flow_id": 3 * i - 20,
            "sensor_id": HOT_SENSOR if i % 3 else int(rng.integers(10, 15)),
            "started_at": None if i % 17 == 0 else started_at,
            "received_at": started_at + timedelta(seconds=3, days=2 * (i % 29 == 0)),
            **dict(zip(FLOW_MEASURES, make_flow_cells(rng, is_attack))),
            "label": (
                rng.choice(["PORT_SWEEP", " SYN_FLOOD"])
                if is_attack != is_mislabelled
                else " BENIGN "[i % 2 :]
            ),
        }
        rows.append(row)
    for i, cell in enumerate(INVALID_CELLS + EDGE_CASE_NUMBERS):
        rows[5 * i][FLOW_MEASURES[3 * i]] = cell
    for i, cell in enumerate(EXTREME_VALUE_CELLS):
        rows[200 + i]["bytes_per_s"] = cell
    for i, label in enumerate(EDGE_CASE_LABELS):
        rows[300 + i]["label"] = label
    rows[400] |= dict.fromkeys(FLOW_MEASURES)
    rows[401] |= {"sensor_id": 99}
    rows[402] |= {
        "urg_flag": "40",
        "started_at": datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
    }
    # Duplicate one flow enough times that its error equals its sensor's 95th percentile.
    return rows + [
        rows[4] | {"flow_id": 10_000 + copy_no, "sensor_id": 98}
        for copy_no in range(60)
    ]


def make_exam_cells(rng: np.random.Generator) -> list[str]:
    age, blood_pressure, chol, heart_rate = rng.normal(
        (55, 130, 245, 150), (9, 17, 50, 22)
    ).round()
    codes = rng.integers(0, 3, 8)
    oldpeak = round(rng.exponential(1.0), 1)
    target = rng.random() < 1 / (
        1
        + math.exp(
            -(0.05 * (age - 55) - 0.03 * (heart_rate - 150) + 0.6 * (oldpeak - 1))
        )
    )
    values = [
        age,
        *codes[:2],
        blood_pressure,
        chol,
        *codes[2:4],
        heart_rate,
        codes[4],
        oldpeak,
        *codes[5:],
        target,
    ]
    return [f"{float(value):g}" for value in values]


def make_exam_rows(rng: np.random.Generator) -> list[dict]:
    clinic_ids = (1, 1, 1, 2, 3, None)
    rows = [
        {
            "exam_id": i,
            "clinic_id": clinic_ids[i % 6],
            **dict(zip(HEART_COLUMNS, make_exam_cells(rng))),
        }
        for i in range(480)
    ]
    for i, cell in enumerate(INVALID_CELLS + EDGE_CASE_NUMBERS):
        rows[7 * i][HEART_COLUMNS[i % 14]] = cell
    for i, target in enumerate((None, "", "2", "NaN", "1.0", " 0 ", "?")):
        rows[200 + i]["target"] = target
    # Clinic 4 has a single class, clinic 5 is perfectly separable, and clinic 6 has no valid exams.
    for i, (clinic_id, target) in enumerate(
        ((4, "1"), (4, "1"), (5, "0"), (5, "1"), (5, "1"), (6, "3"))
    ):
        rows[300 + i] |= {"clinic_id": clinic_id, "target": target}
    return rows + [rows[1]] * 40 + rows[10:20]


def make_file_rows(
    sender_col: str, columns: tuple[str, ...], make_record
) -> list[dict]:
    def make_lines(count: int) -> list[str]:
        return [",".join(make_record()) for _ in range(count)]

    header = ",".join(columns)
    first_cells = (
        "",
        " 7 ",
        "n/a",
        "NaN",
        '"1,5"',
        '"3"',
        "-inf",
        "63.0",
        str(2**63),
        str(2**63 - 1),
    )
    dirty_lines = [",".join([cell, *make_record()[1:]]) for cell in first_cells]
    ragged_lines = [
        "1,2,3",
        ",",
        make_lines(1)[0] + ",",
        make_lines(1)[0] + ',9,"said ""again"", twice"',
        "\t",
        header,
    ]
    contents = [
        "\n".join([header, *make_lines(5)]) + "\n",
        "\ufeff"
        + "\r\n".join(
            [" , ".join(columns) + "\t", *make_lines(2), "", "   ", *make_lines(1)]
        ),
        "\ufeff\n  \n" + "\n".join([header, *dirty_lines, *ragged_lines]),
        "\n".join([",".join(reversed(columns)), ",".join(reversed(make_record()))]),
        "\n".join(
            [
                f'unit.no,"drops/s, net",{header}',
                *(f"4,0.5,{line}" for line in make_lines(2)),
            ]
        ),
        "\n".join([f"{header}, {columns[0]}", *make_lines(1)]),
        "\n".join([",".join(columns[1:]), *make_lines(1)]),
        "\n".join([header.upper(), *make_lines(1)]),
        f"{header},never_filled",
        "\n".join([header, *make_lines(1100)]),
        " \r\n\n",
        "",
        None,
    ]
    rows = [
        {
            "file_id": i,
            sender_col: None if sender_col == "clinic_id" and i == 3 else i % 3,
            "file_name": f"delivery_{i % 5}.csv",
            "received_at": START + timedelta(hours=5 * i),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
    return rows + [rows[0], rows[0], rows[9], rows[12]]


def make_image_rows(rng: np.random.Generator) -> list[dict]:
    def make_image() -> list[list[int]]:
        grid = np.zeros((28, 28), int)
        top, left = rng.integers(2, 14, 2)
        grid[top : top + 12, left : left + 3] = rng.integers(128, 256, (12, 3))
        return grid.tolist()

    def with_pixel(value: int | None) -> list[list[int | None]]:
        return [[value] + [0] * 27, *make_image()[1:]]

    duplicate_image = make_image()
    malformed = [
        None,
        [],
        make_image()[1:],
        [[0] * 27, [0] * 29, *make_image()[2:]],
        [None, *make_image()[1:]],
    ]
    images = [
        *malformed,
        with_pixel(None),
        with_pixel(256),
        with_pixel(-1),
        [[0] * 28] * 28,
    ]
    images += [
        duplicate_image,
        make_image(),
        make_image(),
        duplicate_image,
        *(make_image() for _ in range(30)),
    ]
    splits = ("test", "train", "train")
    rows = [
        {"image_id": i, "split": splits[i % 3], "pixels": grid}
        for i, grid in enumerate(images)
    ]
    return rows + [{"image_id": 1000, "split": "Test", "pixels": make_image()}]


def make_upload_rows(rng: np.random.Generator) -> list[dict]:
    rows: list[dict] = []

    def add_upload(
        run_id: int,
        round_no: int,
        sensor_id: int,
        minute: int,
        n_rows: int | None = 100,
        corrupt=None,
    ) -> None:
        tensors = [rng.normal(0, 0.3, size).tolist() for size in TINY_SIZES]
        rows.append(
            {
                "upload_id": (len(rows) * 37) % 101,
                "run_id": run_id,
                "round_no": round_no,
                "sensor_id": sensor_id,
                "received_at": START + timedelta(minutes=minute),
                "n_rows": n_rows,
                "tensors": tensors if corrupt is None else corrupt(tensors),
            }
        )

    def inject_value(value: float | None):
        return lambda tensors: [*tensors[:-1], [value, *tensors[-1][1:]]]

    for round_no in (1, 2, 5):
        for sensor_id in (HOT_SENSOR, 10, 11, 500):
            add_upload(
                1,
                round_no,
                sensor_id,
                100 * round_no + sensor_id % 7,
                n_rows=sensor_id * round_no,
            )
    # A later re-upload, a re-upload with the same timestamp, and a single-sensor run.
    add_upload(1, 1, 10, 900)
    add_upload(1, 2, 11, 204)
    add_upload(2, 3, 12, 50, corrupt=inject_value(1e30))
    corruptions = [
        lambda _: None,
        lambda t: t[:-1],
        lambda t: [*t, []],
        lambda t: [None, *t[1:]],
        lambda t: t[::-1],
    ]
    for corrupt in [
        *corruptions,
        *map(inject_value, (None, math.nan, math.inf, -math.inf)),
    ]:
        add_upload(1, 5, HOT_SENSOR, 2000, corrupt=corrupt)
    for n_rows in (0, -1, None):
        add_upload(3, 1, 13, 3000, n_rows)
    add_upload(1, 6, 10, 4000, n_rows=0, corrupt=lambda _: None)
    return rows + [rows[0], rows[12], rows[16]]
