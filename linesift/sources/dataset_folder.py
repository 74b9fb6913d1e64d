"""Read a dataset folder: raw switch files plus the switch and client dimension files."""

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linesift.errors import InvalidInputError, MissingInputError
from linesift.operators.attribution import Accounts
from linesift.operators.switches import Switches
from linesift.sources.client_types import TYPE_FILES, read_client_types
from linesift.sources.drop_folder import FolderDelivery
from linesift.sources.plan_catalog import read_plan_catalog
from linesift.sources.session_files import (
    RECORD_COLUMNS,
    SUBSCRIBERS_FILE,
    SWITCHES_FILE,
)
from linesift.storage.background import alongside
from linesift.storage.formats import read_csv, read_parquet, require_path
from linesift.storage.paths import SharedPath
from linesift.storage.report_file import REPORT_NAME
from linesift.storage.workspace import write_output

CLIENTS_FILE = "client.parquet"
PLANS_FILE = "plan.json"
WATCHLIST_FILE = "result_optimized_cleaned2.csv"

# Non-session files expected in a dataset folder. These are not reported as skipped.
_RESERVED_FILES = {
    SWITCHES_FILE,
    SUBSCRIBERS_FILE,
    CLIENTS_FILE,
    PLANS_FILE,
    WATCHLIST_FILE,
}
_RESERVED_FILES.update([REPORT_NAME], *TYPE_FILES.values())

# Column mappings for each file: source column -> (target name, data type).
_SWITCH_COLUMNS = {
    "Id": ("id_psx", "bigint"),
    "PSX": ("psx_code", "string"),
    "Delimiter": ("delim", "string"),
    "DateFormat": ("date_format", "string"),
}
_PLAN_COLUMN = {"IdPlan": ("id_plan", "bigint")}
_CLIENT_COLUMNS = {"Id": ("uid", "string")}


def read_watchlist(path: SharedPath, id_type: str = "bigint") -> DataFrame:
    """Read id_subscriber values from any CSV with an Id column, such as a report."""
    require_path(path, "watchlist")
    return read_csv(path, {"Id": ("id_subscriber", id_type)})


class DatasetFolder:
    """Lazy reader for the files in a dataset folder.

    Session and subscriber ids are 64-bit integers or, with `text_ids`, strings compared exactly.
    """

    def __init__(self, spark: SparkSession, folder: str, text_ids: bool = False):
        self.path = SharedPath(spark, folder)
        self.id_type = "string" if text_ids else "bigint"
        require_path(self.path, "dataset folder")

    @cached_property
    def switches(self) -> Switches:
        """The known switches."""
        return Switches(read_csv(self.path / SWITCHES_FILE, _SWITCH_COLUMNS))

    @cached_property
    def delivery(self) -> FolderDelivery:
        """The folder's top-level files. Subfolders are not scanned."""
        return FolderDelivery(
            self.path, self._file_sizes(), self.switches, self.id_type
        )

    def accounts(self) -> Accounts:
        """Load subscribers, clients, plans and client types. Exactly one of the subscriber and
        client files must have an IdPlan column."""
        columns = {
            "IdClient": ("uid", "string"),
            "IdOnPSX": ("id_subscriber", self.id_type),
        }
        subscribers = read_csv(
            self.path / SUBSCRIBERS_FILE, columns | _PLAN_COLUMN, optional=_PLAN_COLUMN
        )
        clients = read_parquet(
            self.path / CLIENTS_FILE,
            _CLIENT_COLUMNS | _PLAN_COLUMN,
            optional=_PLAN_COLUMN,
        )
        if ("id_plan" in subscribers.columns) == ("id_plan" in clients.columns):
            raise InvalidInputError(
                f"exactly one of {SUBSCRIBERS_FILE} and {CLIENTS_FILE} must have the column IdPlan"
            )
        plans = read_plan_catalog(self.path / PLANS_FILE)
        return Accounts(subscribers, clients, plans, read_client_types(self.path))

    def clean_records(self) -> DataFrame:
        """Return the valid records, parsed directly from the raw session files."""
        return self._with_records(self.delivery).clean_records()

    def raw_records(self) -> DataFrame:
        """Return every data line as a raw record, without cleaning."""
        sizes = self._file_sizes()
        delivery = FolderDelivery(
            self.path, sizes, self.switches, self.id_type, pin_positions=True
        )
        return self._with_records(delivery).records().select(RECORD_COLUMNS)

    def report_skipped(self, output: SharedPath) -> None:
        """Write skip reasons to `skipped_files` and malformed lines to `faulty_lines`."""
        with self.reporting_skipped(output):
            pass

    def reporting_skipped(self, output: SharedPath) -> AbstractContextManager[None]:
        """Does `report_skipped` while a block runs, and finishes it even if the block fails."""
        delivery = self.delivery
        return alongside(
            output.spark,
            lambda: write_output(delivery.skipped(), output, "skipped_files"),
            lambda: write_output(delivery.faults(), output, "faulty_lines"),
        )

    def report_dropped(self, valid_count: int, output: SharedPath) -> None:
        """Log the number of records dropped by cleaning and write `record_counts`."""
        total_count = self.delivery.record_count
        self.delivery.log_dropped(valid_count)
        query = (
            f"SELECT {total_count}L AS records, {total_count - valid_count}L AS dropped"
        )
        write_output(output.spark.sql(query), output, "record_counts")

    def _file_sizes(self) -> dict[str, int]:
        entries = self.path.children().items()
        return {
            name: size
            for name, size in entries
            if size is not None and name not in _RESERVED_FILES
        }

    def _with_records(self, delivery: FolderDelivery) -> FolderDelivery:
        if not delivery.loaded_count:
            raise MissingInputError(
                f"no session file of a known switch has records: {self.path}"
            )
        return delivery
