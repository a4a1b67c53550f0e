"""The scheduled job that loads newly downloaded crash exports through bronze and silver to gold.

Files are processed in numbered batches called *loads*. The ledger records a load's files before it starts
and marks it done at the end. Every write in between overwrites that load's own partitions, so loads are
idempotent and an interrupted one can be rerun without losing or duplicating rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.dates import month_partition_columns
from kerbline.operators.gold import build_daily_stats
from kerbline.plans.quarantine import (
    get_accepted_crashes,
    validate_export_records,
    get_rejected_lines,
)
from kerbline.schemas import MONTH_KEYS, SILVER_COLLISIONS, gold_schema
from kerbline.sources import filesystem
from kerbline.sources.editions import draft
from kerbline.sources.filesystem import PathLike
from kerbline.sources.landing import land_exports
from kerbline.sources.readers import read_if_present
from kerbline.sources.scratch import frees_scratch, materialize
from kerbline.sources.writers import (
    month_partition_filter,
    collect_distinct_months,
    replace_months,
    write_parquet,
)

_LEDGER_SCHEMA = "file_name string, fetch_id bigint, load int"
_QUARANTINE_SCHEMA = (
    "file_name string, line_no int, reason string, line string, load int"
)
_DONE = "_DONE"


@dataclass(frozen=True)
class ExportLoader:
    """Incrementally loads crash exports into the tables under ``folder``."""

    spark: SparkSession
    folder: PathLike

    def ledger(self) -> DataFrame:
        """Read the ledger, which maps each file to its load."""
        return read_if_present(self.spark, self._path("ledger"), _LEDGER_SCHEMA)

    def silver(self) -> DataFrame:
        """Read the accepted records, partitioned by year, month and load."""
        return read_if_present(
            self.spark, self._path("silver"), f"{SILVER_COLLISIONS}, load int"
        )

    def quarantine(self) -> DataFrame:
        """Read the rejected lines."""
        return read_if_present(self.spark, self._path("quarantine"), _QUARANTINE_SCHEMA)

    def gold(self) -> DataFrame:
        """Read the gold table built from all accepted records."""
        return read_if_present(self.spark, self._path("gold"), gold_schema())

    @frees_scratch
    def run(self, attempts: DataFrame, holidays: DataFrame, weather: DataFrame) -> None:
        """Land new downloads, rerun any interrupted load, and load the files not yet in the ledger."""
        landed = land_exports(attempts, self._path("bronze"))
        last_load_id = sum(
            name.startswith("load=")
            for name in filesystem.list_entry_names(self.spark, self._path("ledger"))
        )
        if last_load_id and not filesystem.exists(
            self.spark, self._path("ledger", f"load={last_load_id}", _DONE)
        ):
            self._load(last_load_id, landed, holidays, weather)

        new_files = materialize(
            landed.select("file_name", "fetch_id").join(
                self.ledger(), "file_name", "left_anti"
            )
        )
        if not new_files.isEmpty():
            with draft(self.spark, self._path("ledger")) as staging_path:
                write_parquet(new_files, staging_path)
                filesystem.rename(
                    self.spark,
                    staging_path,
                    self._path("ledger", f"load={last_load_id + 1}"),
                )
            self._load(last_load_id + 1, landed, holidays, weather)

    def _load(
        self, load_id: int, landed: DataFrame, holidays: DataFrame, weather: DataFrame
    ) -> None:
        files = self.ledger().filter(F.col("load") == load_id).drop("load")
        records = validate_export_records(
            landed.join(files, "file_name", "left_semi").withColumn(
                "completed", F.lit(True)
            )
        )
        crashes = get_accepted_crashes(records).withColumn("load", F.lit(load_id))
        write_parquet(crashes, self._path("silver"), [*MONTH_KEYS, "load"], "dynamic")
        write_parquet(
            get_rejected_lines(records).join(files, "fetch_id"),
            self._path("quarantine", f"load={load_id}"),
        )

        silver = self.silver()
        months = collect_distinct_months(silver.filter(F.col("load") == load_id))
        gold = build_daily_stats(
            silver.filter(month_partition_filter(months)), holidays, weather
        )
        replace_months(
            gold.withColumns(month_partition_columns()), self._path("gold"), months
        )
        filesystem.write_new_file(
            self.spark, self._path("ledger", f"load={load_id}", _DONE), b""
        )

    def _path(self, *parts: str) -> str:
        return filesystem.join(self.folder, *parts)
