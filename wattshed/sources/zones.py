"""Paths of the zones that a snapshot moves through under a data root, and of the data lake it is published to."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wattshed.sources import filesystem

LAKE_SETTING = "spark.wattshed.lake"

RAW_PREFIX = "raw_"
PROCESSED_PREFIX = "processed_"
QUARANTINED_PREFIX = "quarantined_"


@dataclass(frozen=True)
class Zones:
    """The directory layout under ``root``. ``root`` and ``lake`` may be any path or URI that Spark can write to."""

    root: str
    lake: str | None = None

    @property
    def raw(self) -> str:
        """Directory of source files, exactly as delivered."""
        return filesystem.join(self.root, "raw")

    @property
    def landed(self) -> str:
        """Directory with one uncleaned Parquet table per raw CSV dataset."""
        return filesystem.join(self.root, "raw_parquet")

    @property
    def processed(self) -> str:
        """Directory with one cleaned table per snapshot that passed the quality gate."""
        return filesystem.join(self.root, "processed")

    @property
    def quarantine(self) -> str:
        """Directory of raw rows quarantined from each snapshot so that the rest could pass validation."""
        return filesystem.join(self.root, "quarantine")

    @property
    def salvaged(self) -> str:
        """Directory of recovered and unrecoverable records from malformed CSV files."""
        return filesystem.join(self.root, "salvaged")

    @property
    def modeled(self) -> str:
        """Directory of the star schema tables."""
        return filesystem.join(self.root, "modeled")

    @property
    def analysis(self) -> str:
        """Directory of the ranked CSV reports."""
        return filesystem.join(self.root, "analysis")

    @property
    def journal(self) -> str:
        """Path of the state file that tracks the progress of the last daily run."""
        return filesystem.join(self.root, "last_run.json")

    def validation_report(self, snapshot: str) -> str:
        """Return the path of a snapshot's JSON data quality report."""
        return filesystem.join(
            self.root,
            "validation",
            f"report_{filesystem.escape_path_name(snapshot)}.json",
        )

    def lake_zone(self, spark: SparkSession, zone: str) -> str | None:
        """Return a zone's path under ``lake``, falling back to ``spark.wattshed.lake``, or None if neither is set."""
        lake_root = self.lake or spark.conf.get(LAKE_SETTING, None)
        return filesystem.join(lake_root, zone) if lake_root else None
