"""Generate a small snapshot of edge cases. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import math
import random
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millwright.contracts import Contract
from millwright.kinds import STANDARD_KINDS, SensorKind

START = datetime(2025, 3, 28, tzinfo=timezone.utc)
INGEST_DATES = ("20250329", "20250331", "20250401", "20250405")

PATHS = (
    "acme/north/hall/Seamer/head 1",
    "acme/north/hall/Seamer/head 2",
    "acme/north/hall/Seamer/head 2 ",
    "acme/south/hall/Seamer/head 1",
    "acme/south//Füller/軸/spare",
    "acme/north/hall",
    "acme//",
    "",
)
SENSORS = ("s0", "s1", "s2", "s3", "s4", "s5", "S5", "s6 ", "")

INVALID_TIMES = (
    None,
    "",
    "11:59",
    "2025",
    "1743500000",
    "31/02/2025 10:00",
    "3/4/2025 1:05",
    "01/04/2025 10:00:00",
    "01/04/2025 24:00",
    "2025-04-01 10:60",
    "2025-04-01T10:00Z",
    "2025-04-01 10:00\n",
    " 2025-04-01",
    "2025-04-01 10:00:00.1234567",
    "２０２５-04-01",
)
EDGE_CASE_TIMES = (
    "2000-01-01 00:03",
    "1969-12-31 23:59:59.5",
    "2025-04-01",
    "2025-04-07T00:00:00Z",
)
EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -50.0,
    100.0,
    300.0,
    500.0,
    1000.01,
)
EDGE_CASE_CODES = (None, "", "on", " OFF ", "c", " F", "K", "ON\t")
RESCUED_DATA_SAMPLES = (
    '{"hertz":"49,7","degrees":"-3,5","velocity":"1,5"}',
    '{"hertz":"900,1","acceleration":null,"peak_to_peak":"0,25"}',
    '{"degrees":"1,5"',
    '{"_c4":"retry"}',
    "[1]",
)
INSTALLATION_DATES = (
    None,
    "unknown",
    "30/02/2024",
    "01/01/2024",
    "2024-01-01",
    "2025-03-30 later",
    "2025-03-30x",
    "31/03/2025",
    "2025-04-02T00:00",
    "2031-01-01",
)


def _make_lineage(contract: Contract, rng: random.Random) -> dict:
    ingest_date = rng.choice(INGEST_DATES)
    loaded_at = datetime.strptime(ingest_date, "%Y%m%d").replace(tzinfo=timezone.utc)
    return {
        "_ingest_date": ingest_date,
        "_ingest_ts": loaded_at + timedelta(hours=rng.choice((0, 0, 70, 200))),
        "_source_file": f"{ingest_date}/{contract.name}_{rng.choice(('gw1', 'gw007', 'gwx'))}.csv",
        "_source_file_mod_time": loaded_at,
        "_source_file_size": 1,
    }


def _make_registry_rows(kind: SensorKind, rng: random.Random) -> list[dict]:
    assignments = list(zip(SENSORS, PATHS))
    reassignments = [
        (rng.choice((*SENSORS[3:], None)), rng.choice((*PATHS, None)))
        for _ in range(14)
    ]
    rows = [
        {
            "uid": rng.choice((None, "r1", f"r{index}")),
            "path": path,
            "installation_date": rng.choice(INSTALLATION_DATES),
            "sensor_id": sensor_id,
            "name": rng.choice((None, None, "", "left", "😀", "ｚ")),
            **_make_lineage(kind.registry, rng),
        }
        for index, (sensor_id, path) in enumerate(assignments + reassignments)
    ]
    return rows + [
        {**row, **_make_lineage(kind.registry, rng)} for row in rng.sample(rows, 4)
    ]


def _format_event_time(event_ts: datetime, rng: random.Random) -> str:
    local_ts = event_ts.astimezone(timezone(timedelta(hours=5, minutes=30)))
    full_precision = [
        f"{event_ts:%Y-%m-%d %H:%M:%S.%f}",
        local_ts.isoformat(),
        f"{event_ts:%Y-%m-%dT%H:%M:%S.%f}Z",
    ]
    minute_precision = [f"{event_ts:%d/%m/%Y %H:%M}", f"{event_ts:%Y-%m-%dT%H:%M}"]
    return rng.choice(
        full_precision
        if event_ts.second or event_ts.microsecond
        else full_precision + minute_precision
    )


def _make_event_times(rng: random.Random) -> list[datetime]:
    """Generate bursts of timestamps around midnight, with gaps at and just above the thresholds."""
    microsecond = timedelta(microseconds=1)
    minute = timedelta(minutes=1)
    gaps = [
        0 * minute,
        minute / 2,
        5 * minute,
        6 * minute,
        10 * minute,
        10 * minute + microsecond,
    ]
    gaps += [60 * minute, 1440 * minute, 1440 * minute + microsecond]
    timestamps = []
    for day in rng.sample(range(8), 4):
        event_ts = START + timedelta(days=day) - rng.choice((3, 10, 60)) * minute
        for _ in range(24):
            timestamps.append(event_ts)
            event_ts += rng.choice(gaps) if rng.random() < 0.12 else minute
    return timestamps


def _values(
    kind: SensorKind, baseline: float, is_stuck: bool, rng: random.Random
) -> dict:
    values = {}
    for column in kind.readings.columns[3:]:
        if column.type == "double":
            spike = 30 if rng.random() < 0.04 else 0
            values[column.name] = (
                0.1 if is_stuck else round(baseline + rng.gauss(0, 1) + spike, 1)
            )
        else:
            codes = column.rules[0].argument
            values[column.name] = (
                codes[0] if is_stuck or rng.random() < 0.8 else codes[1]
            )
    return values


def _corrupt_row(row: dict, kind: SensorKind, rng: random.Random) -> dict:
    column = rng.choice(kind.readings.columns)
    values_by_type = {
        "timestamp": INVALID_TIMES + EDGE_CASE_TIMES,
        "double": EDGE_CASE_NUMBERS + (None,) * 5,
    }
    values_by_column = {"uid": (None, "0", ""), "sensor_id": (None, "unregistered")}
    edge_case_values = values_by_column.get(column.name) or values_by_type.get(
        column.type, EDGE_CASE_CODES
    )
    return {
        **row,
        column.name: rng.choice(edge_case_values),
        "_rescued_data": rng.choice(RESCUED_DATA_SAMPLES),
    }


def _make_readings(kind: SensorKind, rng: random.Random) -> list[dict]:
    rows = []
    for sensor_id in SENSORS:
        for step, event_ts in enumerate(_make_event_times(random.Random(sensor_id))):
            is_stuck = sensor_id == "s2" or (sensor_id == "s1" and 5 < step < 22)
            if rng.random() < 0.85:
                rows.append(
                    {
                        "uid": f"{len(rows):036d}",
                        "sensor_id": sensor_id,
                        "event_time": _format_event_time(event_ts, rng),
                        **_values(kind, 10 + 3 * (step // 40), is_stuck, rng),
                        **_make_lineage(kind.readings, rng),
                    }
                )
    redelivered = [
        {**row, **_make_lineage(kind.readings, rng)} for row in rng.sample(rows, 180)
    ]
    corrupted = [_corrupt_row(row, kind, rng) for row in redelivered[30:]]
    corrupted_twice = [_corrupt_row(row, kind, rng) for row in corrupted[:20]]
    rows += (
        redelivered[:30]
        + corrupted
        + corrupted_twice
        + rng.sample(rows, 20)
        + corrupted[-5:]
    )
    rng.shuffle(rows)
    return rows


_SPEED_HEADER = "uid,sensor_id,event_time,hertz"
_VIBRATION_HEADER = "uid,sensor_id,event_time,acceleration,velocity,peak_to_peak"
_PRESSURE_HEADER = "uid\tsensor_id\tevent_time\tpressure\tunit"
_NUMERIC_EDGE_CASES = (
    "1e3",
    "+.5",
    "5.",
    "NaN",
    "nan",
    "-Infinity",
    "inf",
    " 1",
    "1d",
    "0x1p3",
    ".",
)

LANDING_FILES = {
    "20250408/speed_readings_gw1.csv": (
        f"\ufeff\r\n\n{_SPEED_HEADER}\r\na,s0,2025-04-07,1\r\n\r\n \n{_SPEED_HEADER}"
    ),
    "20250408/speed_readings a+b%20[é].csv": (
        f'{_SPEED_HEADER}\n"b,""1""",s0,"","4,5",,"x,y",z\nc\nd,s\r0,,,\n,,,\n'
    ),
    "20250408/speed_readings.csv": (
        _SPEED_HEADER
        + "".join(f"\ne,s0,2025-04-07,{text}" for text in _NUMERIC_EDGE_CASES)
    ),
    "20250408/speed_readings_empty.csv": "",
    "20250408/speed_readings_blank.csv": "\ufeff\r\n\n",
    "20250408/speed_readings_only_header.csv": f"{_SPEED_HEADER},never_filled\n",
    "20250408/Speed_readings.csv": f"{_SPEED_HEADER}\nf,s0,2025-04-07,1",
    "20250408/speed_readings.csv.tmp": f"{_SPEED_HEADER}\nf,s0,2025-04-07,1",
    "20250408/_speed_readings.csv": f"{_SPEED_HEADER}\nf,s0,2025-04-07,1",
    "20250408/pressure_components.csv": (
        "uid\tpath\tinstallation_date\tsensor_id\tname\n"
        f'p\ta/b\tunknown\tp0\t"{"long, " * 2000}"\n'
        "p\ta/a\t01/01/2020\tp0\t\np\t\t01/01/2024\tp1\tx\n"
    ),
    "20250409/speed_readings_gw1.csv": (
        'hertz,"uid",hertz,event_time,sensor_id,firmware,Firmware,UID,_source_file,a.b `c`,\n'
        "7,g,8,07/04/2025 10:00,s1,2.10,x,y,z,w,nameless\n"
    ),
    "20250409/vibration_readings_gw1.csv": (
        f"{_VIBRATION_HEADER}\nh,s0,2025-03-30 00:00,1,99,1\ni,unregistered,2025-04-08 00:00,1,ERR,NaN\n"
    ),
    "20250409/vibration_readings_late.csv": "velocity,uid,sensor_id,event_time\n2,j,s0,2025-04-08",
    "20250409/temp_components.csv": (
        "uid,path,installation_date,sensor_id,name\nk,acme/new/a/b/c,2040-01-01,s0,moved\n"
    ),
    "20250409/pressure_readings.csv": (
        f"{_PRESSURE_HEADER}\nl\tp0\t2025-04-08\t400\tbar\nl\tp0\t2025-04-08\t14.5\tpsi\n"
        "m\tp0\t2025-04-08\t401\tbar\nn\tp0\t2025-04-08\t1,5\tBAR\no\tp1\t2025-04-08\t1\tbar\n"
    ),
    "20250410/temp_readings_gw1.csv": (
        "uid,sensor_id,event_time,degrees,unit,fields\nq,s1,2025-03-29,290,C,1"
    ),
}


def write_raw_parquet(path: Path, contract: Contract, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(contract.raw_schema)), path
    )


def write_edge_case_snapshot(
    output_dir: Path, source_contracts: Path, seed: int = 7
) -> None:
    rng = random.Random(seed)
    for kind in STANDARD_KINDS:
        write_raw_parquet(
            output_dir / f"{kind.registry.name}.parquet",
            kind.registry,
            _make_registry_rows(kind, rng),
        )
        write_raw_parquet(
            output_dir / f"{kind.readings.name}.parquet",
            kind.readings,
            _make_readings(kind, rng),
        )
    latest_mtime = datetime(2025, 4, 9, 12, tzinfo=timezone.utc)
    files = [
        {
            "file_path": path,
            "modified_at": (
                latest_mtime
                if "late" in path
                else latest_mtime - timedelta(days=30 * index + 1)
            ),
            "file_text": text,
        }
        for index, (path, text) in enumerate(LANDING_FILES.items())
    ]
    orders = [
        {
            "work_order_id": index,
            "path": rng.choice((*PATHS, None, "misspelt")),
            "order_type": rng.choice(("breakdown", "breakdown", "planned")),
            "fault_cause": rng.choice(("bearing", "looseness", None)),
            "opened_at": START
            + timedelta(rng.randrange(11), seconds=rng.choice((0, 30, 600))),
        }
        for index in range(40)
    ]
    for index, order in enumerate(orders):
        duration = timedelta(hours=index % 6 - 1)
        order["closed_at"] = order["opened_at"] + duration if index % 7 else None
    pq.write_table(pa.Table.from_pylist(files), output_dir / "landing_files.parquet")
    pq.write_table(pa.Table.from_pylist(orders), output_dir / "work_orders.parquet")
    shutil.copyfile(source_contracts, output_dir / "source_contracts.parquet")
