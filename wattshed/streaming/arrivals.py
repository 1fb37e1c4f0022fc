"""Streaming jobs that ingest raw files and full snapshots as they arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    row_number,
    struct,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.csv import LATIN_1
from wattshed.functions.times import utc_date
from wattshed.history.snapshots import list_snapshot_names, filter_snapshots
from wattshed.operators.top import latest_per_key
from wattshed.plans.transform import gate_snapshots
from wattshed.schema import SNAPSHOT_COL, SPEC_SCHEMA
from wattshed.sources import filesystem
from wattshed.sources.batch_log import BATCH_COL, BatchLog
from wattshed.sources.csv_blocks import read_entry_blocks, split_files_into_blocks
from wattshed.sources.csv_records import check_files, parse_typed_records
from wattshed.sources.filesystem import Entry
from wattshed.sources.sinks import table_folder
from wattshed.sources.tables import create_local_df
from wattshed.sources.zones import PROCESSED_PREFIX, Zones
from wattshed.streaming.base import ANY_FILE_AGE, StreamJob

log = logging.getLogger(__name__)

_FILE_SCHEMA = "file_name string, modified_at timestamp, encoding string, header array<string>, row_count long, fault string"

# Files are discovered by Spark's file source, or by a sweep of the folder for files that the source skips.
_STREAMED, _SWEPT = "streamed", "swept"


def watch_raw_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``path``, ``length`` and ``modificationTime`` of new CSV files in a folder.

    File contents are omitted so that the job can read large files in byte ranges. Spark skips empty and hidden
    files, so ``folder`` is stored in the ``path`` column's metadata to let the job list them itself.
    """
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE
    )
    files = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    files = files.option("pathGlobFilter", "*.csv").load(folder).drop("content")
    return files.withMetadata("path", {"folder": folder})


class RawFileLander(StreamJob):
    """Ingest each new CSV file into a single raw table exactly once, and maintain an audit log of the files.

    Empty and hidden files are picked up on every start and in every micro-batch.
    """

    def _records(self, source: str) -> BatchLog:
        return self._log(
            f"{source}_records",
            f"file_name string, record_no long, {SPEC_SCHEMA.toDDL()}, record string",
        )

    def _files(self, source: str) -> BatchLog:
        return self._log(f"{source}_files", _FILE_SCHEMA)

    def start(self, files: DataFrame) -> StreamingQuery:
        """Start or resume the query on a ``watch_raw_folder`` stream, or a file stream with a ``content`` column."""
        if "content" in files.columns:
            return self._for_each_batch(
                files,
                lambda df, batch_id: self._land(
                    split_files_into_blocks(df), _STREAMED, batch_id
                ),
            )
        folder = files.schema["path"].metadata["folder"]

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            file_metadata = batch_df.select(
                "path", lit(False), "length", unix_millis("modificationTime")
            )
            entries = [Entry.of(*row) for row in file_metadata.collect()]
            self._land(read_entry_blocks(self.spark, entries), _STREAMED, batch_id)
            self._sweep(folder)

        self._sweep(folder)
        return self._for_each_batch(files, ingest_batch)

    def _land(self, blocks: DataFrame, source: str, batch_id: int) -> None:
        """Append all records from valid files, as raw text plus typed columns, and log the status of every file."""
        scan = check_files(blocks)
        self._records(source).append(
            parse_typed_records(scan.sound_blocks(), SPEC_SCHEMA, keep=["record"]),
            batch_id,
        )
        self._files(source).append(scan.files, batch_id)

    def _sweep(self, folder: str) -> None:
        """Ingest empty and hidden CSV files. Each sweep journals its files first so a retry processes the same set."""
        entries = filesystem.list_folder(self.spark, folder, hidden=True)
        skipped = [
            entry
            for entry in entries
            if entry.name.endswith(".csv") and (entry.is_hidden or not entry.size)
        ]
        journal_path = self.path("_sweeps.json")
        sweep_id_by_file = filesystem.read_json(self.spark, journal_path) or {}
        last_sweep_id = max(sweep_id_by_file.values(), default=0)
        for sweep_id in (last_sweep_id, last_sweep_id + 1):
            pending = [
                entry
                for entry in skipped
                if sweep_id_by_file.get(entry.name, last_sweep_id + 1) == sweep_id
            ]
            if pending and not self._files(_SWEPT).has(sweep_id):
                sweep_id_by_file |= {entry.name: sweep_id for entry in pending}
                filesystem.write_json(self.spark, journal_path, sweep_id_by_file)
                self._land(read_entry_blocks(self.spark, pending), _SWEPT, sweep_id)

    def records(self) -> DataFrame:
        """Return all ingested raw records."""
        return (
            self._records(_STREAMED)
            .read()
            .union(self._records(_SWEPT).read())
            .drop(BATCH_COL)
        )

    def files(self) -> DataFrame:
        """Return the audit log of all files seen, with ``fault`` set for those that failed."""
        return (
            self._files(_STREAMED)
            .read()
            .union(self._files(_SWEPT).read())
            .drop(BATCH_COL)
        )

    def result(self) -> DataFrame:
        """Return file and record counts grouped by the files' UTC modification date."""
        is_ingested = col("fault").isNull()
        by_day = self.files().groupBy(utc_date("modified_at").alias("modified_day"))
        return by_day.agg(
            count_if(is_ingested).alias("landed_files"),
            count_if(~is_ingested).alias("failed_files"),
            count_if(is_ingested & (col("encoding") == LATIN_1)).alias("latin1_files"),
            zeroifnull(F.sum("row_count")).alias("records"),
        )


class SnapshotGate(StreamJob):
    """Clean and validate snapshots as they arrive, always serving the passing snapshot whose name sorts last.

    ``folder`` is a data root. Whenever more rows arrive for a snapshot, the whole snapshot is revalidated. If it then
    fails, its previously published table is moved from the processed zone to quarantine. To avoid serving a partial
    snapshot, deliver it atomically, either as a single file or by moving a complete folder into place.
    """

    @property
    def _arrivals(self) -> BatchLog:
        schema = f"{SNAPSHOT_COL} string, delivered_at timestamp, kept_rows long, passed boolean"
        return self._log("arrivals", schema)

    def start(self, snapshots: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query."""
        return self._for_each_batch(snapshots, self.handle)

    def handle(self, snapshots: DataFrame, batch_id: int) -> None:
        """Write each snapshot's report, and its processed table if it passes. Failed checks do not stop the job."""
        parts = self._log("parts", snapshots.schema.toDDL(), [SNAPSHOT_COL])
        parts.append(snapshots, batch_id)
        snapshots = filter_snapshots(
            parts.read(batch_id, near=snapshots), list_snapshot_names(snapshots)
        ).drop(BATCH_COL)

        zones = Zones(self.folder)
        reports = gate_snapshots(snapshots, zones)
        for name in (report[SNAPSHOT_COL] for report in reports if not report.success):
            processed_path = table_folder(zones.processed, PROCESSED_PREFIX + name)
            if filesystem.exists(self.spark, processed_path):
                log.warning("Withdrawing the earlier part of snapshot %s", name)
                filesystem.move(
                    self.spark,
                    processed_path,
                    table_folder(zones.quarantine, f"withdrawn_{batch_id}_{name}"),
                )

        results = [
            (report[SNAPSHOT_COL], report.checked_rows, report.success)
            for report in reports
        ]
        audit_df = create_local_df(
            self.spark,
            results,
            f"{SNAPSHOT_COL} string, kept_rows long, passed boolean",
        )
        delivery_times = snapshots.groupBy(SNAPSHOT_COL).agg(
            F.max("delivered_at").alias("delivered_at")
        )
        self._arrivals.append(audit_df.join(delivery_times, SNAPSHOT_COL), batch_id)

    def result(self) -> DataFrame:
        """Return one audit row per snapshot, numbered by latest arrival, with the snapshot served from that point."""
        arrival_window = Window.orderBy(BATCH_COL, "delivered_at", SNAPSHOT_COL)
        served = F.max(when(col("passed"), struct(SNAPSHOT_COL, "kept_rows"))).over(
            arrival_window
        )
        return latest_per_key(
            self._arrivals.read(), [SNAPSHOT_COL], [BATCH_COL]
        ).select(
            SNAPSHOT_COL,
            row_number().over(arrival_window).alias("arrival_no"),
            "kept_rows",
            "passed",
            served[SNAPSHOT_COL].alias("served_snapshot"),
            served["kept_rows"].alias("served_rows"),
        )
