"""Registration of SQL user-defined functions (UDFs).

Unlike Python UDFs, these are inlined by Spark into the calling query, so a per-row lookup becomes
a single join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def register_lookup(
    name: str, table: DataFrame, key: str, columns: Sequence[str]
) -> None:
    """Register the table function `name(key)`, which returns the `columns` of the matching rows.

    Call it once with `FROM name(7)`, or for every row with `LEFT JOIN LATERAL name(t.id)`.
    """
    view = _quote_identifier(f"{name}_rows")
    table.createOrReplaceTempView(view)
    table.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {_quote_identifier(name)}(
            wanted_key {table.schema[key].dataType.simpleString()}
        )
        RETURNS TABLE
        RETURN SELECT {", ".join(map(_quote_identifier, columns))}
               FROM {view} WHERE {_quote_identifier(key)} = wanted_key
    """)


def register_increment(spark: SparkSession, name: str, delta: int) -> None:
    """Register the scalar function `name(amount)`, which adds `delta` to a monetary amount."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {_quote_identifier(name)}(amount DECIMAL(18, 2))
        RETURNS DECIMAL(18, 2)
        RETURN amount + {delta:d}
    """)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
