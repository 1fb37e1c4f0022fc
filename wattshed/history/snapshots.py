"""Order and select snapshots. Snapshots are sorted by name in code point order, regardless of delivery time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lag, lead

from wattshed.schema import SNAPSHOT_COL
from wattshed.sources.scratch import materialize


def list_snapshot_names(snapshots: DataFrame) -> list[str]:
    """Return the distinct snapshot names in ascending order."""
    return sorted(
        row[SNAPSHOT_COL] for row in snapshots.select(SNAPSHOT_COL).distinct().collect()
    )


def get_latest_snapshot_names(snapshots: DataFrame, count: int) -> list[str]:
    """Return the last ``count`` snapshot names in ascending order."""
    latest_rows = (
        snapshots.select(SNAPSHOT_COL)
        .distinct()
        .orderBy(desc(SNAPSHOT_COL))
        .take(count)
    )
    return [row[SNAPSHOT_COL] for row in reversed(latest_rows)]


def filter_snapshots(snapshots: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter to the named snapshots. The names are pushed down as literals, so the scan skips other files."""
    return snapshots.filter(col(SNAPSHOT_COL).isin(list(names)))


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the last snapshot in name order."""
    return filter_snapshots(snapshots, get_latest_snapshot_names(snapshots, 1))


def calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with its ``previous_name`` and ``next_name``, null where there is none."""
    window = Window.orderBy(SNAPSHOT_COL)
    adjacent_names = {
        "previous_name": lag(SNAPSHOT_COL).over(window),
        "next_name": lead(SNAPSHOT_COL).over(window),
    }
    return materialize(
        snapshots.select(SNAPSHOT_COL).distinct().withColumns(adjacent_names),
        "calendar",
    )
