"""Sales channels from the customer registry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulbook.functions import cells
from haulbook.operators.joins import join_lookups
from haulbook.operators.rows import first_per_key, project, with_required_columns

NO_CHANNEL = "(sem cadastro)"


def first_registrations(registry: DataFrame) -> DataFrame:
    """Return the first registry row for each customer, even if its channel is null."""
    parsed = with_required_columns(registry, customer=cells.code("cod_cliente"))
    return first_per_key(
        project(parsed, "customer", "row_no", channel="nome_canal"), ["customer"]
    )


def join_channel_skewed(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Join the sales channel to source rows, which may be heavily skewed by customer."""
    return join_lookups(df, (channels, ["customer"])).fillna({"channel": NO_CHANNEL})


def join_channel_daily(customer_days: DataFrame, channels: DataFrame) -> DataFrame:
    """Join the sales channel to rows aggregated by customer and day, which have no hot keys."""
    return customer_days.join(channels, "customer", "left").fillna(
        {"channel": NO_CHANNEL}
    )
