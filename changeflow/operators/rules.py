"""Declarative rules for adjusting amounts.

Thresholds, tiers, per-group raises, bands and commissions are all modeled as an ordered list of
bands, where the first match applies. A rule compiles to one `CASE` expression, so any number of
rules run in a single pass over a table, without a shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from changeflow.functions.numbers import MONEY, sum_money
from changeflow.functions.predicates import any_of, holds, in_range

Amount = int | Decimal


@dataclass(frozen=True, kw_only=True)
class Band:
    """An adjustment that adds `add` to amounts within the bounds, optionally limited to `group`.

    If `times_rate` is set, the sum is then multiplied by one plus the row's rate.
    """

    group: Any = None
    above: Amount | None = None
    at_least: Amount | None = None
    up_to: Amount | None = None
    add: Amount = 0
    times_rate: bool = False


Rule = Sequence[Band]


@dataclass(frozen=True)
class AmountAdjuster:
    """Applies adjustment rules using the configured amount, group and rate columns.

    A null amount stays null. A null rate yields null unless `missing_rate` provides a default.
    """

    amount: str
    group: str | None = None
    rate: str | None = None
    missing_rate: Amount | None = None

    def matches(self, rule: Rule) -> Column:
        """Return whether any band of the rule matches the row."""
        return holds(any_of(*(self._condition(band) for band in rule)))

    def adjusted(self, rule: Rule) -> Column:
        """Return the adjusted amount, rounded once to cents, or the original if no band matches."""
        cases = [(self._condition(band), self._result(band)) for band in rule]
        return first_case(cases, col(self.amount)).cast(MONEY)

    def apply(self, df: DataFrame, *rules: Rule) -> DataFrame:
        """Apply the rules in order, each to the output of the previous one."""
        for rule in rules:
            df = df.withColumn(self.amount, self.adjusted(rule))
        return df

    def effects(self, df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
        """Report `changed` and `voided` (nulled) counts and `cost` per rule, applied in order."""
        summaries = []
        for step, (name, rule) in enumerate(rules.items(), start=1):
            df = df.withColumns(
                {self.amount: self.adjusted(rule), "_before": col(self.amount)}
            )
            df = df.withColumns(
                {
                    f"_gain_{step}": col(self.amount) - col("_before"),
                    f"_voided_{step}": isnull(self.amount) & isnotnull("_before"),
                }
            )
            summary = struct(
                lit(step).alias("step"),
                lit(name).alias("rule"),
                count_if(col(f"_gain_{step}") != 0).alias("changed"),
                count_if(f"_voided_{step}").alias("voided"),
                sum_money(F.sum(f"_gain_{step}")).alias("cost"),
            )
            summaries.append(summary)
        return df.agg(array(*summaries).alias("steps")).select(inline("steps"))

    def _condition(self, band: Band) -> Column:
        in_band = in_range(
            self.amount, above=band.above, at_least=band.at_least, up_to=band.up_to
        )
        return (
            in_band if band.group is None else (col(self.group) == band.group) & in_band
        )

    def _result(self, band: Band) -> Column:
        incremented = col(self.amount) + band.add
        if band.times_rate:
            return incremented * (1 + coalesce(self.rate, lit(self.missing_rate)))
        return incremented


def value_by_group(group_col: str, values: Mapping[Any, Any], default: Any) -> Column:
    """Look up the group in a small static mapping, using `default` for unmapped or null groups."""
    return first_case(
        ((col(group_col) == key, value) for key, value in values.items()), default
    )


def first_case(cases: Iterable[tuple[Column, Any]], default: Any) -> Column:
    """Build a `CASE WHEN` expression from ordered `(condition, value)` pairs."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)
