"""Read the loaded tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linesift.operators.attribution import Accounts
from linesift.operators.cleaning import clean_records
from linesift.operators.rollup import aggregate_session_hours
from linesift.operators.series import only_listed
from linesift.operators.switches import Switches
from linesift.sources.client_types import COMPANY, PERSON, union_client_types
from linesift.sources.session_files import numbered_lines
from linesift.storage.formats import read_parquet
from linesift.storage.paths import SharedPath

# Required columns for each table: source column -> (target name, data type).
TABLE_COLUMNS = {
    "session_records": {
        "id_session": ("id_session", "bigint"),
        "id_subscriber": ("id_subscriber", "bigint"),
        "start_session": ("start_session", "string"),
        "up_tx": ("up_tx", "string"),
        "down_tx": ("down_tx", "string"),
        "file_name": ("file_name", "string"),
        "received_at": ("received_at", "timestamp_ntz"),
    },
    "session_file_lines": {
        "file_name": ("file_name", "string"),
        "line_no": ("line_no", "bigint"),
        "line_text": ("line_text", "string"),
        "received_at": ("received_at", "timestamp_ntz"),
    },
    "psx_attrs": {
        "id": ("id_psx", "bigint"),
        "psx": ("psx_code", "string"),
        "delim": ("delim", "string"),
        "date_format": ("date_format", "string"),
    },
    "subscribers": {
        "id_client": ("uid", "string"),
        "id_on_psx": ("id_subscriber", "bigint"),
    },
    "client_accounts": {"id": ("uid", "string"), "id_plan": ("id_plan", "bigint")},
    "tariff_plans": {"id": ("id_plan", "bigint"), "enabled": ("enabled", "boolean")},
    "physical_clients": {"id": ("uid", "string")},
    "company_clients": {"uid": ("uid", "string")},
    "watchlist": {"id": ("id_subscriber", "bigint")},
    "case_verdicts": {
        "id_subscriber": ("id_subscriber", "bigint"),
        "case_day": ("session_day", "date"),
        "compromised": ("compromised", "boolean"),
    },
    "verdict_log": {
        "id_subscriber": ("id_subscriber", "bigint"),
        "case_day": ("session_day", "date"),
        "compromised": ("compromised", "boolean"),
        "given_at": ("given_at", "timestamp_ntz"),
    },
}


class Tables:
    """Lazy, schema-validating reader for the tables in a folder. Key columns are standardized
    to id_subscriber, uid, id_plan, id_psx and psx_code."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_parquet(
                self.folder / f"{name}.parquet", TABLE_COLUMNS[name]
            )
        return self._frames[name]

    @cached_property
    def switches(self) -> Switches:
        """The known switches."""
        return Switches(self["psx_attrs"])

    def client_types(self) -> DataFrame:
        """Return the uid and type of every client in the person and company tables."""
        clients_by_type = {
            PERSON: self["physical_clients"],
            COMPANY: self["company_clients"],
        }
        return union_client_types(self.spark, clients_by_type)

    def accounts(self, client_types: DataFrame | None = None) -> Accounts:
        """Load subscribers, clients and plans. `client_types` overrides the stored types."""
        types = self.client_types() if client_types is None else client_types
        return Accounts(
            self["subscribers"], self["client_accounts"], self["tariff_plans"], types
        )

    def file_lines(self) -> DataFrame:
        """Return the lines of the files in the drop folder."""
        return numbered_lines(self["session_file_lines"])

    def clean_records(self) -> DataFrame:
        """Return the valid session records."""
        return clean_records(self["session_records"], self.switches)

    def session_hours(self) -> DataFrame:
        """Aggregate the valid records by session-hour."""
        return aggregate_session_hours(self.clean_records())

    def watched_session_hours(self) -> DataFrame:
        """The session-hours of watchlisted subscribers. Others' records are not even parsed."""
        records = only_listed(self["session_records"], self["watchlist"])
        return aggregate_session_hours(clean_records(records, self.switches))
