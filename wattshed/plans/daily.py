"""Daily pipeline: extract, transform, model, load. A failed stage stops all downstream stages.

Completed stages are checkpointed in a journal, so an incomplete run on the same input resumes where it stopped.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from wattshed.plans.extract import run_extract
from wattshed.plans.load import get_published_zone, run_load
from wattshed.plans.model import run_model
from wattshed.plans.transform import run_transform
from wattshed.quality.rules import GATE_RULES, Rule
from wattshed.quality.validation import QualityGateError
from wattshed.sources import filesystem
from wattshed.sources.datasets import CsvParser, list_datasets, parse_csv, signature
from wattshed.sources.scratch import scratch_scope
from wattshed.sources.sinks import TABLE_COL, count_rows_by_table
from wattshed.sources.tables import create_local_df
from wattshed.sources.zones import RAW_PREFIX, Zones
from wattshed.star.build import MODEL_NAME_JOIN_KEY
from wattshed.star.tables import TABLE_NAMES, TableListener, read_star

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "model", "load")


@dataclass(frozen=True)
class DailyRun:
    """A single pipeline run from the raw directory of ``zones`` to its data lake.

    ``only_changed`` is passed to the extract job, ``rules`` and ``keep_empty_text`` to the transform job, and
    ``match_on`` and ``on_star_table`` to the model job. Quality gate failures are not retried.
    """

    spark: SparkSession
    zones: Zones
    stages: Sequence[str] = STAGES
    rules: Sequence[Rule] = GATE_RULES
    match_on: Sequence[str] = MODEL_NAME_JOIN_KEY
    keep_empty_text: bool = False
    only_changed: bool = False
    retries: int = 1
    retry_seconds: float = 180
    on_star_table: TableListener | None = None

    def run(self) -> DataFrame:
        """Run the pending stages and return ``written_tables``. Fail fast if the load stage has no lake configured."""
        if "load" in self.stages:
            log.info(
                "The run will publish to %s", get_published_zone(self.spark, self.zones)
            )
        current_signature = self._signature()
        journal = filesystem.read_json(self.spark, self.zones.journal)
        if (
            journal is None
            or journal["complete"]
            or journal["signature"] != current_signature
        ):
            journal = {"signature": current_signature, "complete": False, "tables": {}}
            filesystem.write_json(self.spark, self.zones.journal, journal)

        parse = self._parser()
        stage_funcs = {
            "extract": partial(self._extract, parse),
            "transform": partial(self._transform, parse),
            "model": self._model,
            "load": self._load,
        }
        with scratch_scope(self.spark):
            for stage in self.stages:
                if stage in journal["tables"]:
                    log.info("Stage %s has already finished", stage)
                    continue
                journal["tables"][stage] = self._with_retries(stage, stage_funcs[stage])
                journal["complete"] = stage == self.stages[-1]
                filesystem.write_json(self.spark, self.zones.journal, journal)
        return self.written_tables()

    def written_tables(self) -> DataFrame:
        """Return the tables written by the last run's completed stages, with row counts read back from storage."""
        journal = filesystem.read_json(self.spark, self.zones.journal) or {"tables": {}}
        empty_df = create_local_df(
            self.spark, [], "stage string, table_name string, row_count long"
        )
        return reduce(
            DataFrame.union,
            [self._count(*stage_tables) for stage_tables in journal["tables"].items()],
            empty_df,
        )

    def _signature(self) -> str:
        """Fingerprint the inputs and settings to detect when the output of completed stages is stale."""
        settings = (
            self.zones,
            tuple(self.stages),
            tuple(self.rules),
            tuple(self.match_on),
            self.keep_empty_text,
        )
        entries = filesystem.list_folder(self.spark, self.zones.raw, hidden=True)
        inputs = [
            entry
            for entry in entries
            if not entry.is_hidden or entry.name.endswith(".csv")
        ]
        return signature(self.spark, inputs, *settings)

    def _parser(self) -> CsvParser:
        """Return a caching parser so the transform job reuses the latest snapshot parsed by the extract job.

        The other snapshots are only landed.
        """
        latest_entries = [
            dataset.entry for dataset in list_datasets(self.spark, self.zones.raw)[-1:]
        ]
        return cache(
            lambda entry: parse_csv(
                self.spark,
                entry,
                self.keep_empty_text,
                read_once=entry not in latest_entries,
            )
        )

    def _with_retries(
        self, stage: str, stage_func: Callable[[], list[str]]
    ) -> list[str]:
        retries_left = self.retries
        while True:
            try:
                return stage_func()
            except Exception as error:
                if isinstance(error, QualityGateError) or not retries_left:
                    raise
                log.warning(
                    "Stage %s failed and is tried again in %g s: %s",
                    stage,
                    self.retry_seconds,
                    error,
                )
            retries_left -= 1
            time.sleep(self.retry_seconds)

    def _extract(self, parse: CsvParser) -> list[str]:
        summary = run_extract(
            self.spark, self.zones, only_changed=self.only_changed, parse=parse
        )
        landed = summary.filter(col("status") == "landed")
        return sorted(
            RAW_PREFIX + row.dataset for row in landed.select("dataset").collect()
        )

    def _transform(self, parse: CsvParser) -> list[str]:
        return [run_transform(self.spark, self.zones, self.rules, parse)]

    def _model(self) -> list[str]:
        run_model(self.spark, self.zones, self.match_on, self.on_star_table)
        return list(TABLE_NAMES)

    def _load(self) -> list[str]:
        return [run_load(self.spark, self.zones)]

    def _count(self, stage: str, tables: list[str]) -> DataFrame:
        if stage == "model":
            star_tables = zip(
                tables, read_star(self.spark, self.zones.modeled).tables()
            )
            tagged_dfs = [
                table.select(lit(name).alias(TABLE_COL)) for name, table in star_tables
            ]
            counts = (
                reduce(DataFrame.union, tagged_dfs)
                .groupBy(TABLE_COL)
                .agg(count("*").alias("row_count"))
            )
        elif stage == "load":
            counts = count_rows_by_table(
                self.spark, get_published_zone(self.spark, self.zones)
            )
        else:
            counts = count_rows_by_table(
                self.spark,
                self.zones.landed if stage == "extract" else self.zones.processed,
            )
        tables_df = create_local_df(
            self.spark,
            [(stage, name) for name in tables],
            f"stage string, `{TABLE_COL}` string",
        )
        return tables_df.join(counts, TABLE_COL, "left").select(
            "stage", TABLE_COL, zeroifnull("row_count")
        )
