"""Trade as it was known on a date.

A reported figure counts from its release until a later one for the same flow
replaces it.  Every figure is stored with that span, so the totals of any number
of dates come from one pass over the spans and never from the reports again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrortrade.operators.flows import filter_flow
from mirrortrade.schemas import EXPORT, IMPORT, PANEL_YEARS

REPORTED = ["trade_flow", "year", "reporter_iso", "partner_iso", "commodity_code"]
TOTALS = ["trade_flow", "year", "reporter_iso"]
NEW_YEARS = [dt.date(year, 1, 1) for year in range(1990, 2011)]


def figure_spans(reports: DataFrame, years: Iterable[int] = PANEL_YEARS) -> DataFrame:
    """Every released figure with the time from which it counts and the time of its successor (NULL: still counts).

    Of figures released together the greatest counts, and repeats count once.
    """
    rows = filter_flow(reports, years, extra=["released_at"]).where(F.col("trade_flow").isin(EXPORT, IMPORT))
    figures = rows.groupBy(*REPORTED, "released_at").agg(F.max("trade_value_usd").alias("trade_value_usd"))
    successor = F.lead("released_at").over(Window.partitionBy(*REPORTED).orderBy("released_at"))
    return figures.select(*REPORTED, "trade_value_usd", F.col("released_at").alias("known_from"), successor.alias("known_until"))


def totals_as_of(spans: DataFrame, dates: Iterable[dt.date] = NEW_YEARS) -> DataFrame:
    """Per date, flow, year and reporter: the figures known before that date, and their total value.

    Spans are first added up by the dates between which they count, so what is
    repeated for each date is a few sums per reporter and not its figures.
    """
    dates = sorted(dates)
    starts = F.array(*[F.lit(day).cast("timestamp") for day in dates])
    # The first date after a time: a figure released at midnight is known from the next date on.
    first_after = lambda c: F.size(F.filter(starts, lambda day: day <= F.col(c)))
    until = F.when(F.col("known_until").isNull(), len(dates)).otherwise(first_after("known_until"))
    sums = (
        spans.select(*TOTALS, "trade_value_usd", first_after("known_from").alias("begin"), until.alias("end"))
        .where("begin < end").groupBy(*TOTALS, "begin", "end")
        .agg(F.count("*").alias("reports"), F.sum("trade_value_usd").alias("value_usd"))
    )
    days = F.array(*[F.lit(day) for day in dates])
    return (
        sums.withColumn("as_of", F.explode(F.slice(days, F.col("begin") + 1, F.col("end") - F.col("begin"))))
        .groupBy("as_of", *TOTALS).agg(F.sum("reports").alias("reports"), F.sum("value_usd").alias("value_usd"))
    )
