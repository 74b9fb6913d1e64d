"""Test the report and drill-down jobs on files on disk against hand-computed results.

The dataset, including its malformed files, is synthetic.
"""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linesift import Rule
from linesift.cli import main
from linesift.errors import InvalidInputError, MissingInputError
from linesift.jobs.drilldown import drilldown_from_folder, read_export
from linesift.jobs.report import report_from_folder
from linesift.sources import client_types
from linesift.sources.client_types import read_client_types
from linesift.sources.dataset_folder import DatasetFolder
from linesift.sources.plan_catalog import read_plan_catalog
from linesift.storage.paths import SharedPath
from linesift.storage.report_file import read_report
from linesift.storage.workspace import read_output
from linesift.streaming.ingest import FileIngest
from tests.builders import HEADER
from tests.comparison import assert_rows_equal, fetch

DATASET = {
    "psxattrs.csv": """Id,PSX,Delimiter,DateFormat
1,a1,",",%d-%m-%Y %H:%M:%S
2,b2,|,%Y/%m/%d %H:%M:%S
""",
    "psx_a1_001.csv": f"""{HEADER}
10,1,01-01-2024 00:05:00,60,50
10,1,01-01-2024 00:45:00,40,50
11,1,01-01-2024 01:10:00,200,100
12,1,01-01-2024 02:10:00,300,100
14,1,01-01-2024 03:10:00,10,100
15,1,01-01-2024 04:10:00,500,100
16,1,01-01-2024 07:10:00,500,100
20,2,01-01-2024 00:00:00,924,1000
21,2,01-01-2024 01:00:00,925,1000
22,2,not a date,900,1
,2,01-01-2024 05:00:00,900,1
30,3,1-1-2024 0:00:00,5,0
31,3,01-01-2024 01:00:00,oops,0
32,3,01-01-2024 02:00:00,7,
33,3,01-01-2024 03:00:00,NaN,10
""",
    "psx_b2_001.txt": """IdSubscriber|IdSession|DownTx|UpTx|StartSession|Note
1|13|100|400|2024/01/01 02:30:00|second session in one hour
4|40|10|10|2024/01/01 00:00:00|client is both person and company
5|50|10|20|2024/01/01 00:00:00|plan is not in the plan table
6|60|10|30|2024/01/01 00:00:00|subscriber has no client row
7|70|10|40|2024/01/01 00:00:00|no subscriber row
""",
    "psx_zz_001.csv": f"{HEADER}\n80,1,01-01-2024 09:00:00,900,1\n",
    "psx_a1_002.csv": f"""{HEADER}
90,1,01-01-2024 10:00:00,900,1
91,1,01-01-2024 11:00:00,900,1,surplus
""",
    "psx_a1_003.csv": f"{HEADER}\n",
    "psx_a1_004.csv": "",
    "subscribers.csv": "IdClient,IdOnPSX\nu1,1\nu2,2\nu3,3\nu4,4\nu5,5\nu6,6\n",
    "client.parquet": {
        "Id": ["u1", "u2", "u3", "u4", "u5"],
        "IdPlan": [100, 200, 100, 100, 999],
    },
    "physical.parquet": {"Id": ["u1", "u4", "u5"]},
    "company.parquet": {"Id": ["x", "y"], "UID": ["u2", "u4"]},
    "plan.json": '[{"Id": 100, "Enabled": true},\n {"Id": 200, "Enabled": false}]',
    "result_optimized_cleaned2.csv": "Id\n2\n3\n2\n42\n",
}
EXPECTED_PARSE_ERROR = (
    "psx_a1_002.csv",
    3,
    "too_many_fields",
    5,
    6,
    "91,1,01-01-2024 11:00:00,900,1,surplus",
)
EXPECTED_REPORT = [
    *[
        (1, "u1", "P", 100, True, True, float(total))
        for total in (200, 300, 400, 500, 600, 600)
    ],
    (2, "u2", "C", 200, False, True, 1925.0),
    (3, "u3", "1", 100, True, True, 5.0),
    (3, "u3", "1", 100, True, True, 7.0),
    (4, "u4", "P", 100, True, True, 20.0),
    (4, "u4", "C", 100, True, True, 20.0),
    (5, "u5", "P", 999, None, True, 30.0),
]


def write_files(folder: Path, files: dict) -> str:
    """Write strings verbatim and column dicts as Parquet, skipping files whose content is None."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, str):
            (folder / name).write_bytes(content.encode())
        elif content is not None:
            pq.write_table(pa.table(content), folder / name)
    return str(folder)


@pytest.fixture
def dataset(tmp_path):
    """Return a factory that writes the dataset, with overrides, to a path with special characters."""
    folder = tmp_path / "данные a+b [2024] {x}"
    return lambda overrides=(): write_files(folder, DATASET | dict(overrides))


def test_report_matches_expected_output_and_is_idempotent(spark, dataset, caplog):
    folder = dataset()
    assert_rows_equal(report_from_folder(spark, folder), EXPECTED_REPORT)
    assert "1 malformed files, such as psx_a1_002.csv" in caplog.text
    assert_rows_equal(report_from_folder(spark, folder), EXPECTED_REPORT)
    assert_rows_equal(
        read_output(SharedPath(spark, folder), "skipped_files"),
        [
            ("psx_zz_001.csv", "unknown_switch"),
            ("psx_a1_002.csv", "malformed"),
            ("psx_a1_003.csv", "header_only"),
            ("psx_a1_004.csv", "empty"),
        ],
    )
    assert_rows_equal(
        read_output(SharedPath(spark, folder), "record_counts"), [(20, 2)]
    )
    assert_rows_equal(
        read_output(SharedPath(spark, folder), "faulty_lines"), [EXPECTED_PARSE_ERROR]
    )


def test_excluded_files_are_reported_without_being_read(spark, dataset):
    excluded = {
        "psx_zz_large.csv": (HEADER * 100, "unknown_switch"),
        "_notes.csv": ("x", "unknown_switch"),
        "psx_a1_001.csv.bak": (HEADER, "ignored"),
    }
    files = {name: content for name, (content, _) in excluded.items()}
    delivery = DatasetFolder(
        spark, dataset(files | {"old/psx_a1_1.csv": HEADER})
    ).delivery
    input_files = {Path(path).name for path in delivery.records().inputFiles()}
    assert "psx_a1_001.csv" in input_files and input_files.isdisjoint(
        [*excluded, "psx_a1_1.csv"]
    )
    skip_reasons = dict(delivery.skipped().collect())
    assert all(skip_reasons[name] == reason for name, (_, reason) in excluded.items())


def test_text_ids_require_option_and_dropped_records_are_logged(
    spark, dataset, output, caplog
):
    rows = ["S-9,L-01,1-1-2024 0:0:0,9,1", "S-10,L-01,1-1-2024 0:0:0,1,9"]
    rows += ["x,L-01,1-1-2024 1:0:0,8,1", "x,L-1,1-1-2024 1:0:0,8,1"]
    folder = dataset(
        {
            "psx_a1_001.csv": "\n".join([HEADER, *rows]),
            "psx_b2_001.txt": None,
            "subscribers.csv": "IdClient,IdOnPSX\nu2,L-01\n",
            "result_optimized_cleaned2.csv": "Id\nL-01\n",
        }
    )
    assert report_from_folder(spark, folder).isEmpty()
    assert "cleaning dropped 4 of 4 records" in caplog.text
    report_df = report_from_folder(spark, folder, Rule(min_streak=2), text_ids=True)
    assert_rows_equal(report_df, [("L-01", "u2", "C", 200, False, True, 9.0)])
    main(["drilldown", folder, str(output), "--text-ids"])
    exported_rows = read_export(spark, str(output), "anomalies_L-01").collect()
    assert [row.id_session for row in exported_rows] == ["S-10", "S-9", "x"]


def test_report_part_files_have_headers_and_are_sorted(spark, dataset, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = dataset()
    main(["report", folder])
    part_files = sorted(Path(folder, "result_optimized.csv").glob("part-*.csv"))
    tables = [list(csv.reader(path.read_text().splitlines())) for path in part_files]
    assert len(part_files) > 1
    assert {",".join(table[0]) for table in tables} == {
        "Id,UID,Type,IdPlan,TurnOn,Hacked,Traffic"
    }
    actual = [(row[0], row[6]) for table in tables for row in table[1:]]
    assert actual == [(str(row[0]), f"{row[6]:.0f}") for row in EXPECTED_REPORT]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (Rule(threshold=0.95), [row for row in EXPECTED_REPORT if row[0] != 2]),
        (Rule(min_streak=2), EXPECTED_REPORT[1:3]),
        (Rule(min_streak=3), EXPECTED_REPORT[2:3]),
        (Rule(min_streak=4), []),
    ],
)
def test_stricter_rules(spark, dataset, rule, expected):
    assert_rows_equal(report_from_folder(spark, dataset(), rule), expected)


def test_client_type_defaults_to_zero_without_type_rows(spark, dataset, caplog):
    folder = dataset(
        {
            "physical.parquet": None,
            "company.parquet": {"UID": pa.array([], pa.string())},
        }
    )
    expected = [
        (*row[:2], "0", *row[3:])
        for row in EXPECTED_REPORT
        if row[:3] != (4, "u4", "C")
    ]
    assert_rows_equal(report_from_folder(spark, folder), expected)
    assert "no physical.parquet or phisical.parquet" in caplog.text


def test_plan_ids_can_be_read_from_subscribers_file(spark, dataset):
    subscribers_csv = "IdPlan,IdOnPSX,IdClient\n200.0,2,u2\n100,6.0,u6\n100,7,\n"
    folder = dataset(
        {"subscribers.csv": subscribers_csv, "client.parquet": {"Id": ["u2"]}}
    )
    assert_rows_equal(
        report_from_folder(spark, folder),
        [EXPECTED_REPORT[6], (6, "u6", "1", 100, True, True, 40.0)],
    )


@pytest.mark.parametrize(
    ("changes", "persons"),
    [
        (
            {"physical.parquet": None, "phisical.parquet": {"UID": ["u9 ", None]}},
            ["u9 ", None],
        ),
        ({"phisical.parquet": {"Id": ["u9"]}}, ["u1", "u4", "u5"]),
        ({"physical.parquet": "not Parquet at all"}, []),
        ({"physical.parquet": {"Name": ["u1"]}}, []),
    ],
)
def test_type_files_are_read_independently(spark, dataset, changes, persons):
    types_df = read_client_types(SharedPath(spark, dataset(changes)))
    assert_rows_equal(
        types_df, [("u2", "C"), ("u4", "C"), *[(uid, "P") for uid in persons]]
    )


@pytest.mark.parametrize(
    "name", ["psxattrs.csv", "subscribers.csv", "client.parquet", "plan.json"]
)
def test_missing_required_file_raises_with_file_name(spark, dataset, name):
    with pytest.raises(MissingInputError, match=name):
        report_from_folder(spark, dataset({name: None}))


def test_missing_column_raises_with_column_name(spark, dataset):
    with pytest.raises(InvalidInputError, match="IdOnPSX"):
        report_from_folder(spark, dataset({"subscribers.csv": "IdClient,Line\nu1,1\n"}))


def test_missing_session_data_raises_and_still_writes_diagnostics(spark, dataset):
    folder = dataset({"psx_a1_001.csv": None, "psx_b2_001.txt": None})
    with pytest.raises(MissingInputError, match="no session file"):
        report_from_folder(spark, folder)
    assert_rows_equal(
        read_output(SharedPath(spark, folder), "faulty_lines"), [EXPECTED_PARSE_ERROR]
    )


def test_cluster_failure_is_not_treated_as_corrupt_type_file(
    spark, dataset, monkeypatch
):
    failing_df = spark.range(1).selectExpr("raise_error('connection lost')")
    monkeypatch.setattr(client_types, "_read_uids", lambda path: failing_df.collect())
    with pytest.raises(Exception, match="connection lost"):
        read_client_types(SharedPath(spark, dataset()))


def test_unsupported_date_format_fails_job_only_when_used(spark, dataset):
    switches_csv = DATASET["psxattrs.csv"] + "3,c3,;,%d/%m/%y\n4,d4,|,%G-%V\n"
    assert_rows_equal(
        report_from_folder(spark, dataset({"psxattrs.csv": switches_csv})),
        EXPECTED_REPORT,
    )
    folder = dataset(
        {"psxattrs.csv": switches_csv, "psx_d4_1.txt": DATASET["psx_b2_001.txt"]}
    )
    with pytest.raises(Exception, match="unsupported directive %G"):
        report_from_folder(spark, folder)
    assert_rows_equal(read_report(SharedPath(spark, folder)), EXPECTED_REPORT)


def test_cli_reports_missing_input(spark, dataset, output):
    with pytest.raises(SystemExit, match="dataset folder not found"):
        main(["report", str(output)])
    with pytest.raises(SystemExit, match="watchlist not found"):
        main(
            ["drilldown", dataset({"result_optimized_cleaned2.csv": None}), str(output)]
        )


def test_drilldown_exports_series_and_overwrites_previous_output(
    spark, dataset, output
):
    folder = dataset({"other.csv": "Note,Id\nx,1\ny,\n"})
    assert drilldown_from_folder(spark, folder, str(output)).count() == 6
    export_df = read_export(spark, str(output), "anomalies_3").select(
        "id_session", "traffic", "anomaly"
    )
    assert export_df.collect() == [
        (30, 5, True),
        (31, 0, False),
        (32, 7, True),
        (33, 10, False),
    ]
    assert_rows_equal(spark.read.parquet(str(output / "missing_ids")), [(42,)])

    series_df = drilldown_from_folder(
        spark, folder, str(output), f"{folder}/other.csv", Rule(min_streak=2)
    )
    assert_rows_equal(
        series_df.select("id_session", "anomaly"),
        [(n, n in (11, 12)) for n in range(10, 17)],
    )
    assert read_export(spark, str(output), "anomalies_3").isEmpty()


def test_reading_files_matches_reading_lines_table(spark, odd_dir, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    file_contents_query = """
        SELECT file_name, string_agg(line_text, chr(13) || chr(10) ORDER BY line_no)
        FROM session_file_lines GROUP BY ALL"""
    folder = write_files(tmp_path, dict(fetch(odd_dir, file_contents_query)))
    with open(tmp_path / "psxattrs.csv", "w", newline="") as file:
        switches = fetch(odd_dir, "SELECT * FROM psx_attrs")
        csv.writer(file).writerows(
            [("Id", "PSX", "Delimiter", "DateFormat"), *switches]
        )

    dataset = DatasetFolder(spark, folder)
    assert_rows_equal(
        dataset.raw_records(), fetch(odd_dir, "SELECT * FROM read_session_files")
    )
    columns = ["file_name", "id_session", "turn_on", "up_tx"]
    expected = fetch(odd_dir, f"SELECT {', '.join(columns)} FROM clean_file_records")
    assert_rows_equal(dataset.clean_records().select(columns), expected)
    assert_rows_equal(
        dataset.delivery.faults(),
        fetch(odd_dir, "SELECT * FROM diagnose_malformed_files"),
    )


def test_malformed_line_numbers_are_correct_across_file_splits(
    spark, dataset, output, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    lines = ["\ufeff", *[""] * 400, HEADER, *["1,2,3"] * 200, '1,"2', "", ",,,,,"]
    folder = dataset({"psx_a1_002.csv": "\n".join(lines), "psx_a1_5.csv": '"Id\n1,2,3'})
    main(["diagnose", folder, str(output)])
    assert_rows_equal(
        read_output(output, "faulty_lines"),
        [
            ("psx_a1_002.csv", 603, "open_quote", 5, None, '1,"2'),
            ("psx_a1_002.csv", 605, "too_many_fields", 5, 6, ",,,,,"),
            ("psx_a1_5.csv", 1, "open_quote", None, None, '"Id'),
        ],
    )


def test_streaming_ingest_processes_each_file_exactly_once(spark, dataset, output):
    folder = dataset({"psx_b2_001.txt": None})
    main(["ingest", folder, str(output)])
    job = FileIngest(
        output, DatasetFolder(spark, folder).switches, SharedPath(spark, folder)
    )
    assert job.result().count() == 13

    content = DATASET["psx_b2_001.txt"]
    write_files(
        Path(folder), {"psx_b2_[1] 0:0.txt": content, "old/psx_b2_2.txt": content}
    )
    for _ in range(2):
        main(["ingest", folder, str(output)])
    counts_df = job.result().groupBy("file_name").count()
    assert_rows_equal(counts_df, [("psx_a1_001.csv", 13), ("psx_b2_[1] 0:0.txt", 5)])
    skipped = job.skipped_files.read().collect()
    assert skipped.count(("psx_a1_002.csv", "malformed")) == 1
    assert ("old/psx_b2_2.txt", "ignored") in skipped
    assert skipped.count(("psx_a1_004.csv", "empty")) == 1
    assert_rows_equal(job.faulty_lines.read(), [EXPECTED_PARSE_ERROR])

    write_files(Path(folder), {"psx_a1_alone.csv": ""})
    main(["ingest", folder, str(output)])
    assert ("psx_a1_alone.csv", "empty") in job.skipped_files.read().collect()


@pytest.mark.parametrize(
    "document",
    [
        '\ufeff [{"Id": 1, "Enabled": true, "X": {"a": [1]}},\n {"Id": 2.0}, {"Enabled": false}]',
        '{"Id": [1, 2, null],\n "Enabled": [true, null, false], "Name": ["a", "b", "c"]}',
        '{"Id": {"0": 1, "7": 2},\n "Enabled": {"x": false, "7": null, "0": true}}',
    ],
)
def test_supported_plan_layouts_return_same_rows(spark, tmp_path, document):
    path = (
        SharedPath(spark, write_files(tmp_path, {"plan.json": document})) / "plan.json"
    )
    assert_rows_equal(read_plan_catalog(path), [(1, True), (2, None), (None, False)])


@pytest.mark.parametrize(
    "document",
    [
        "",
        "plans",
        "[1, 2]",
        '[{"Name": "a"}]',
        '{"Id": 1, "Enabled": true}',
        '{"Id": [1], "Enabled": []}',
        '[{"Id": 1, "Enabled": true}, {"Id": 2',
    ],
)
def test_unknown_plan_layout_raises(spark, tmp_path, document):
    path = (
        SharedPath(spark, write_files(tmp_path, {"plan.json": document})) / "plan.json"
    )
    with pytest.raises(InvalidInputError, match="unknown layout"):
        read_plan_catalog(path)
