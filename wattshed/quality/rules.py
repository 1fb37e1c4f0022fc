"""Declarative data quality rules and the suite enforced on writes to the processed zone."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from wattshed.functions.specs import wh_per_km
from wattshed.functions.text import quoted
from wattshed.schema import MEASURE_BOUNDS, CARGO_COL, DRIVETRAINS, VEHICLE_KEY
from wattshed.sources import filesystem

EXPECTATIONS = ("not_null", "between", "in_set", "of_type")

# Computed measures that rules can reference by name as if they were stored columns.
DERIVED_MEASURES = {"wh_per_km": wh_per_km}


def measure(name: str) -> Column:
    """Resolve a name to a derived measure or a stored column."""
    return DERIVED_MEASURES[name]() if name in DERIVED_MEASURES else col(quoted(name))


@dataclass(frozen=True)
class Rule:
    """An expectation on one column. It passes if the fraction of violating rows is at most ``tolerance``."""

    expectation: str
    column_name: str
    lower: float | None = None
    upper: float | None = None
    allowed: tuple[str, ...] = ()
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if self.expectation not in EXPECTATIONS:
            raise ValueError(
                f"Unknown expectation {self.expectation!r}; choose one of {EXPECTATIONS}"
            )

    def settings(self) -> dict[str, Any]:
        """Return the populated fields for JSON serialization."""
        return {
            name: value
            for name, value in asdict(self).items()
            if value not in (None, ())
        }

    def broken(self) -> Column | None:
        """Return a predicate matching violating rows, or None for a schema rule. Nulls violate only 'not_null'."""
        value = measure(self.column_name)
        if self.expectation == "not_null":
            return value.isNull()
        if self.expectation == "between":
            return ~value.between(self.lower, self.upper)
        if self.expectation == "in_set":
            return ~value.isin(*self.allowed)
        return None


def not_null(column: str, tolerance: float = 0.0) -> Rule:
    """Expect the column to have no nulls. Empty strings do not count as null."""
    return Rule("not_null", column, tolerance=tolerance)


def between(column: str, lower: float, upper: float, tolerance: float = 0.0) -> Rule:
    """Expect the column's values to be within inclusive bounds. NaN is out of bounds."""
    return Rule("between", column, lower, upper, tolerance=tolerance)


def in_set(column: str, values: Iterable[str], tolerance: float = 0.0) -> Rule:
    """Expect each value in the column to exactly match one of ``values``."""
    return Rule("in_set", column, allowed=tuple(values), tolerance=tolerance)


def of_type(column: str, data_type: str) -> Rule:
    """Expect the column to have the given Spark type, such as 'double'."""
    return Rule("of_type", column, allowed=(data_type,))


VALUE_RULES = (
    *[not_null(name) for name in VEHICLE_KEY],
    *[between(name, *bounds) for name, bounds in MEASURE_BOUNDS.items()],
    in_set("drivetrain", DRIVETRAINS),
)
GATE_RULES = (*VALUE_RULES, of_type("length_m", "double"), of_type(CARGO_COL, "double"))


def save_rules(spark: SparkSession, path: str, rules: Sequence[Rule]) -> None:
    """Write a rule suite to a human-readable, editable JSON file."""
    filesystem.write_json(spark, path, {"rules": [rule.settings() for rule in rules]})


def load_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Read a rule suite written by ``save_rules``."""
    document = filesystem.read_json(spark, path)
    if document is None:
        raise FileNotFoundError(f"There is no rule file {path}")
    return [
        Rule(**{**fields, "allowed": tuple(fields.get("allowed", ()))})
        for fields in document["rules"]
    ]
