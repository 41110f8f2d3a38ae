"""Data quality rules evaluated as aggregate expressions. NaN is treated as null throughout."""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, asdict, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shoplake.functions.values import nan_to_null


class Rule(ABC):
    """Base class for data quality rules. `column` is '*' for table-level rules."""

    name: ClassVar[str]
    column: str
    mostly: float

    @abstractmethod
    def measure(self, df: DataFrame) -> Column:
        """Return an aggregate over `df` as a struct of `considered`, `unexpected` and `verdict`.

        Either both counts are set, or `verdict` holds a status determined without counting values.
        """

    def parameters(self) -> dict:
        """Return the rule's parameters for reporting, omitting those set to None."""
        return {
            name: value for name, value in asdict(self).items() if value is not None
        }


class TableRule(Rule):
    """Base class for table-level rules."""

    column = "*"
    mostly = 1.0

    @abstractmethod
    def holds(self, df: DataFrame) -> Column:
        """Return a boolean aggregate that is true if the table satisfies the rule."""

    def measure(self, df: DataFrame) -> Column:
        return _measurement(verdict=when(self.holds(df), "passed").otherwise("failed"))


@dataclass(frozen=True)
class RowCount(TableRule):
    """Checks that the table has at least `low` rows and, if set, at most `high`."""

    name = "row_count"
    low: int = 1
    high: int | None = None

    def holds(self, df: DataFrame) -> Column:
        return ~_is_out_of_range(count("*"), self.low, self.high)


@dataclass(frozen=True)
class Columns(TableRule):
    """Checks that the table has exactly the expected columns, in order."""

    name = "columns"
    expected: tuple[str, ...]

    def holds(self, df: DataFrame) -> Column:
        return lit(tuple(df.columns) == self.expected)


@dataclass(frozen=True)
class ColumnRule(Rule):
    """Base class for column-level rules, which require a pass rate of at least `mostly`.

    An `optional` rule is skipped when the column is missing or has no non-null values.
    """

    column: str
    _: KW_ONLY
    mostly: float = 1.0
    optional: bool = False

    def value(self, df: DataFrame) -> Column:
        """Return the rule's column with NaN converted to null."""
        return nan_to_null(self.column, dict(df.dtypes)[self.column])

    def considered(self, df: DataFrame) -> Column:
        """Return an aggregate counting the rows that the rule evaluates."""
        return count(self.value(df))

    @abstractmethod
    def unexpected(self, df: DataFrame) -> Column:
        """Return an aggregate counting the rows that violate the rule."""

    def measure(self, df: DataFrame) -> Column:
        if self.column not in df.columns:
            return _measurement(verdict="skipped" if self.optional else "failed")
        counts = _measurement(self.considered(df), self.unexpected(df))
        if not self.optional:
            return counts
        has_values = count(self.value(df)) > 0
        return when(has_values, counts).otherwise(_measurement(verdict="skipped"))


@dataclass(frozen=True)
class NotNull(ColumnRule):
    """Checks that values are not null."""

    name = "not_null"

    def considered(self, df: DataFrame) -> Column:
        return count("*")

    def unexpected(self, df: DataFrame) -> Column:
        return count_if(self.value(df).isNull())


@dataclass(frozen=True)
class Unique(ColumnRule):
    """Checks that values are unique. Every row with a duplicated value counts as a violation."""

    name = "unique"

    def unexpected(self, df: DataFrame) -> Column:
        values_df = df.select(self.value(df).alias("value")).dropna()
        duplicates_df = values_df.groupBy("value").count().filter("count > 1")
        return duplicates_df.agg(zeroifnull(F.sum("count"))).scalar()


@dataclass(frozen=True)
class ValueRule(ColumnRule):
    """Base class for rules that check each non-null value independently."""

    @abstractmethod
    def offends(self, df: DataFrame) -> Column:
        """Return a predicate that is true if a row violates the rule, or null for a null value."""

    def unexpected(self, df: DataFrame) -> Column:
        return count_if(self.offends(df))


@dataclass(frozen=True)
class Between(ValueRule):
    """Checks that values are within an inclusive range. A bound of None means unbounded."""

    name = "between"
    low: float | None = None
    high: float | None = None

    def offends(self, df: DataFrame) -> Column:
        return _is_out_of_range(self.value(df), self.low, self.high)


@dataclass(frozen=True)
class InSet(ValueRule):
    """Checks that values are in the allowed set. Matching is case- and whitespace-sensitive."""

    name = "in_set"
    allowed: tuple

    def offends(self, df: DataFrame) -> Column:
        return ~self.value(df).isin(*self.allowed)


@dataclass(frozen=True)
class Suite:
    """A named set of rules that passes when no rule fails."""

    name: str
    rules: tuple[Rule, ...]

    @property
    def value_rules(self) -> list[ValueRule]:
        """The non-optional value rules, which can also be evaluated per row or per group."""
        return [
            rule
            for rule in self.rules
            if isinstance(rule, ValueRule) and not rule.optional
        ]


def good_share(evaluated_count: Column, violation_count: Column) -> Column:
    """Return a rule's pass rate, or null if no values were evaluated."""
    return try_divide(evaluated_count - violation_count, evaluated_count)


def meets_threshold(
    evaluated_count: Column, violation_count: Column, threshold: Column
) -> Column:
    """Return whether the pass rate is at least `threshold`; true if no values were evaluated."""
    return coalesce(
        good_share(evaluated_count, violation_count) >= threshold, lit(True)
    )


def _measurement(
    evaluated_count: Column | None = None,
    violation_count: Column | None = None,
    verdict: Column | str | None = None,
) -> Column:
    fields = struct(lit(evaluated_count), lit(violation_count), lit(verdict))
    return fields.cast("struct<considered bigint, unexpected bigint, verdict string>")


def _is_out_of_range(value: Column, low: float | None, high: float | None) -> Column:
    too_low = lit(False) if low is None else value < low
    return too_low if high is None else too_low | (value > high)
