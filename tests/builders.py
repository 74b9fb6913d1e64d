"""Builders for small test tables. All subscribers, clients, records and defects are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linesift.sources.tables import TABLE_COLUMNS

START = datetime(2024, 3, 3)
HEADER = "IdSession,IdSubscriber,StartSession,UpTx,DownTx"
SWITCHES = [(1, "a1", ",", "%d-%m-%Y %H:%M:%S"), (2, "b2", "|", "%Y/%m/%d %H:%M:%S")]
GATEWAY = 1

_ARROW_TYPES = {
    "array<int>": pa.list_(pa.int32()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row)) for row in rows], pa.schema(fields)
    )


def make_dataframe(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def session_hours(spark: SparkSession, rows) -> DataFrame:
    """Build session-hours from (subscriber, hour, session, switch, upload, download) tuples."""
    schema = (
        "id_subscriber bigint, hour_no int, id_session bigint, id_psx bigint, "
        "up_tx double, down_tx double"
    )
    return make_dataframe(spark, rows, schema).selectExpr(
        "*", "up_tx + down_tx AS traffic"
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all tables as Parquet. Omitted ones are empty, but psx_attrs defaults to SWITCHES."""
    folder.mkdir(parents=True, exist_ok=True)
    rows_by_table.setdefault("psx_attrs", SWITCHES)
    for table, columns in TABLE_COLUMNS.items():
        schema = ", ".join(f"{name} {dtype}" for name, (_, dtype) in columns.items())
        pq.write_table(
            make_arrow_table(rows_by_table.get(table, []), schema),
            folder / f"{table}.parquet",
        )
    return str(folder)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after START."""
    return START + timedelta(hours=hours)


def make_record(
    subscriber, hours, up_tx, down_tx, session=None, received=None
) -> tuple:
    """Build a raw switch a1 record that starts, and by default is received, `hours` after START."""
    session = 1000 * subscriber + int(hours) if session is None else session
    start = at(hours).strftime(SWITCHES[0][3])
    received_at = at(hours if received is None else received)
    return (
        session,
        subscriber,
        start,
        str(up_tx),
        str(down_tx),
        "psx_a1_1.csv",
        received_at,
    )


def file_lines(name: str, lines, received: float = 0) -> list[tuple]:
    """Build the session_file_lines rows for one file."""
    return [
        (name, line_no, line, at(received))
        for line_no, line in enumerate(lines, start=1)
    ]


def make_switch_file(name: str, records) -> list[tuple]:
    """Build the session_file_lines rows for a CSV file of `make_record` tuples."""
    return file_lines(name, [HEADER, *(",".join(map(str, row[:5])) for row in records)])


_DIRTY_SWITCHES = [
    *SWITCHES,
    (2, "b2x", ";", "%d.%m.%Y %H:%M:%S"),
    (3, "007", "\t", "%Y%m%dT%H%M%S"),
    (-4, "7", ",", "%Hh%M'%S [%m/%d/%Y]"),
    (5, "twice", ",", "%d-%m-%Y %H:%M:%S"),
    (5, "twice", ",", "%d-%m-%Y %H:%M:%S"),
    (None, "lab", "|", "%d-%m-%Y %H:%M:%S"),
    (6, "", ",", "%d-%m-%Y %H:%M:%S"),
    (7, "new", None, None),
    (8, None, ",", "%d-%m-%Y %H:%M:%S"),
]
_DIRTY_BYTE_COUNTS = [
    None,
    "",
    "0",
    "-0",
    "-512",
    ".5",
    " 64 ",
    "1e3",
    "1000",
    "NaN",
    "1e999",
    "15d",
    "１２",
]
_DIRTY_START_TIMES = [
    None,
    "",
    "soon",
    "31-02-2024 10:00:00",
    "2024-03-04 10:00:00",
    "3-3-2024 1:2:3",
]
_DIRTY_SUBSCRIBER_IDS = [*range(2, 22), -5, 0, 2**63 - 1]


def _make_dirty_records(
    rng: random.Random, num_sessions: int, switch=None
) -> list[tuple]:
    records = []
    for _ in range(num_sessions):
        subscriber = (
            GATEWAY
            if rng.random() < 1 / 3
            else rng.choice([*_DIRTY_SUBSCRIBER_IDS, None])
        )
        session = rng.choice([rng.randrange(-50, 20_000)] * 40 + [None, 7])
        hours = rng.choice([18, 90, 168]) + rng.randrange(12 * 6) / 6
        start = at(hours) if rng.random() > 0.02 else datetime(1969, 12, 31, 23, 30)
        is_upload_heavy = rng.random() < 0.55
        for _ in range(rng.choice([1, 1, 2, 3])):
            _, code, _, date_format = switch or rng.choice(
                [SWITCHES[0]] * 25 + _DIRTY_SWITCHES[1:9]
            )
            down_tx = rng.randrange(1, 3000) * 1000
            ratio = rng.choice(
                [924, 940, 3000, 3000] if is_upload_heavy else [80, 100, 130, 400]
            )
            values = [
                start.strftime(date_format),
                str(down_tx * ratio // 1000),
                str(down_tx),
            ]
            if rng.random() < 0.15:
                index = rng.randrange(3)
                values[index] = rng.choice(
                    _DIRTY_BYTE_COUNTS if index else _DIRTY_START_TIMES
                )
            name = rng.choice(
                [f"psx_{code}_1.csv"] * 60 + ["psx_a1.csv", "PSX_a1_1.csv", "notes"]
            )
            delay = rng.choice([1, 1, 1, 2, 7, 30, 100, -3.0001])
            row = (session, subscriber, *values, name, at(int(hours) + delay))
            records += [row] * rng.choice([1] * 9 + [3])
    return records


def _make_dirty_files(rng: random.Random) -> list[tuple]:
    def make_lines(switch, num_sessions=25) -> list[str]:
        column_order = rng.sample(range(6), 6)
        note = f'"a{switch[2]} ""b"""'
        table = [[*HEADER.split(","), "Note"]]
        table += [
            [*row[:5], rng.choice([note, None])]
            for row in _make_dirty_records(rng, num_sessions, switch)
        ]
        fields = [
            ["" if row[i] is None else str(row[i]) for i in column_order]
            for row in table
        ]
        return [switch[2].join(row) for row in fields]

    base_lines = make_lines(SWITCHES[0], 60)
    line = "5,2,03-03-2024 20:00:00,9,1"
    files = {
        f"psx_{switch[1]}_main.txt": make_lines(switch)
        for switch in _DIRTY_SWITCHES[:9]
    } | {
        "psx_a1_first.csv": base_lines,
        "psx_a1_copy [1] (a+b) 100% 10:00.csv": base_lines,
        "psx_a1_cut.csv": base_lines[:-1],
        "psx_a1_swapped.csv": [base_lines[0], *base_lines[:0:-1]],
        "old/psx_a1_1.csv": base_lines,
        "psx_a1_1.CSV": base_lines,
        "psx_a1.csv": base_lines[:4],
        "psx_new_1.csv": ["Rack,Slot", "1,2"],
        "psx_a1_marked.csv": ["\ufeff" + HEADER, "", line, HEADER, "5,2", " "],
        "psx_a1_blank_start.csv": ["\ufeff", "", HEADER + ",UpTx", line + ",1"],
        "psx_a1_cased.csv": [
            HEADER.replace("DownTx", "downtx"),
            line,
            "1.0," + line[2:],
        ],
        "psx_a1_long.csv": [HEADER, line, line + ","],
        "psx_a1_open.csv": [HEADER, line, '5,2,"x""'],
        "psx_a1_quotes.csv": [HEADER, '"5",2,a"b,"",","'],
        "psx_a1_header.csv": [HEADER],
        "psx_a1_empty.csv": [""],
    }
    return [
        row
        for name, lines in files.items()
        for row in file_lines(name, lines, len(name) % 3)
    ]


def make_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate dense, dirty tables: a gateway with a third of the records, streaks that cross
    midnight and a daylight-saving change, and null, duplicate and orphaned keys throughout.
    """
    rng = random.Random(seed)
    overlapping_streak_records = [
        make_record(subscriber, hours, 4_000_000, 10)
        for subscriber, start_hour in [
            (30, 40),
            (31, 40),
            (32, 42),
            (33, 44),
            (34, 60),
            (35, 60),
        ]
        for hours in range(start_hour, start_hour + 8)
    ]
    clients = [f"u{number}" for number in range(12)] + ["u1 ", "U1", 'a,"b"', "", None]
    subscriber_ids = [GATEWAY, *_DIRTY_SUBSCRIBER_IDS, 30, 99, None]
    days = [date(2024, 3, day) for day in (3, 4, 6, 7, 10, 20)] + [None]
    tables = {
        "session_records": _make_dirty_records(rng, 700) + overlapping_streak_records,
        "session_file_lines": _make_dirty_files(rng),
        "psx_attrs": list(_DIRTY_SWITCHES),
        "subscribers": [
            (rng.choice(clients), rng.choice(subscriber_ids)) for _ in range(36)
        ]
        + [("u1", GATEWAY)] * 2,
        "client_accounts": [
            (rng.choice(clients), rng.choice([1, 2, 3, 9, None])) for _ in range(18)
        ]
        + [("u1", 1), ("", 2), ('a,"b"', 1)],
        "tariff_plans": [
            (1, True),
            (2, True),
            (2, False),
            (3, None),
            (3, None),
            (None, True),
        ],
        "physical_clients": [(rng.choice(clients),) for _ in range(10)],
        "company_clients": [(rng.choice(clients),) for _ in range(7)],
        "watchlist": [
            (GATEWAY,),
            (GATEWAY,),
            (3,),
            (-5,),
            (30,),
            (99,),
            (12345,),
            (None,),
        ],
        "case_verdicts": [
            (
                rng.choice(subscriber_ids),
                rng.choice(days),
                rng.choice([True, False, False, None]),
            )
            for _ in range(150)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["verdict_log"] = [
        (*row, at(rng.randrange(-24, 250))) for row in tables["case_verdicts"]
    ]
    return tables
