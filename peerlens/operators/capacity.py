"""Growth of live exchange capacity over time, with a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from .membership import existing_lan_exchanges
from .reports import attach_row
from .staging import stg_internet_exchanges


def _first_day(month: Column) -> Column:
    """First day of a month numbered from January 1970."""
    return F.add_months(F.lit("1970-01-01").cast("date"), month)


def capacity_growth_forecast(
    connections: DataFrame, ix_lans: DataFrame, internet_exchanges: DataFrame, fitted_months: int = 36, ahead: int = 12
) -> DataFrame:
    """Per region and month: live ports added, capacity reached, and ``ahead`` months of forecast.

    Live ports of existing exchanges count from the month they were created. The
    forecast follows the least-squares line through a region's last
    ``fitted_months`` months. Ports are reduced to one row per LAN and month
    before any join, so what follows is as small as the calendar.
    """
    created = F.col("created_at")
    per_lan = (
        connections.where("operational and created_at is not null")
        .groupBy("ixlan_id", (12 * (F.year(created) - 1970) + F.month(created) - 1).alias("month"))
        .agg(F.count(F.lit(1)).alias("ports"), F.sum(C.clean_speed("speed")).alias("speed"))
    )
    regions = stg_internet_exchanges(internet_exchanges).select("ix_id", F.col("clean_region").alias("region"))
    added = (
        per_lan.join(existing_lan_exchanges(ix_lans, internet_exchanges), "ixlan_id")
        .join(regions, "ix_id")
        .groupBy("region", "month")
        .agg(F.sum("ports").alias("ports"), F.sum("speed").alias("speed"))
    )
    span = added.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = attach_row(added.select("region").distinct(), span)
    so_far = Window.partitionBy("region").orderBy("month")
    actual = (
        calendar.select("region", "last", F.explode(F.sequence("first", "last")).alias("month"))
        .join(added, ["region", "month"], "left")
        .select(
            "region",
            "month",
            (F.col("month") - F.col("last")).alias("offset"),
            F.coalesce("ports", F.lit(0)).cast("bigint").alias("added_ports"),
            F.sum(F.coalesce("speed", F.lit(0))).over(so_far).cast("double").alias("capacity"),
        )
    )
    x, y = F.col("offset").cast("double"), F.col("capacity")
    lines = (
        actual.where(F.col("offset") > -fitted_months)
        .groupBy("region")
        .agg(
            F.max("month").alias("last"),
            F.avg(x).alias("mid"),
            F.avg(y).alias("level"),
            F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("slope"),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
    )
    return actual.select(
        "region", _first_day(F.col("month")).alias("month"), F.lit("actual").alias("kind"), "added_ports", y.alias("capacity_mbps")
    ).unionByName(
        lines.select(
            "region",
            _first_day(F.col("last") + F.col("step")).alias("month"),
            F.lit("forecast").alias("kind"),
            F.lit(None).cast("bigint").alias("added_ports"),
            (F.col("level") + F.col("slope") * (F.col("step") - F.col("mid"))).alias("capacity_mbps"),
        )
    )
