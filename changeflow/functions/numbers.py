"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, when
from pyspark.sql.types import DataType, DecimalType, IntegralType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def round_to_type(value: Column, data_type: DataType) -> Column:
    """Cast a value to `data_type`, rounding half away from zero.

    Decimal casts round implicitly, but an integral cast would truncate 250.5 to 250.
    """
    return (F.round(value) if isinstance(data_type, IntegralType) else value).cast(
        data_type
    )


def sum_money(total: Column) -> Column:
    """Cast an already aggregated sum to `MONEY_TOTAL`, replacing null with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)


def avg_money(amount: Column) -> Column:
    """Compute the mean, rounded once to cents. `avg` would round to six decimal places first."""
    total_cents = (F.sum(amount) * 100).cast("decimal(30,0)")
    count = nullif(F.count(amount), lit(0))
    abs_avg_cents = call_function("div", 2 * F.abs(total_cents) + count, 2 * count)
    return from_cents(when(total_cents < 0, -abs_avg_cents).otherwise(abs_avg_cents))


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents * Decimal("0.01")).cast(MONEY)
