"""Continuous periods of downtime from the outages that snapshots report.

Every snapshot says since when a site has been down.  Successive snapshots repeat
an outage, so their periods are joined where they overlap or touch.

A snapshot's periods of one site all end when it was taken and thus are one
period, which is found before anything is gathered by site.  The periods of a site
are then joined within months and only the results across months, so that the
placeholder id, which most snapshots report, is spread over many tasks.

Downtime per month counts the time that at least one period of a site covers.
Periods are cut at the ends of months first, and those that end together become
one, so a site has at most one more of them in a month than there were snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagewise.functions.cleaning import clean_zone, normalize_type, null_token_to_null
from outagewise.operators.ingest import loaded_sheets
from outagewise.operators.tagging import filter_mapped_zones, region_map

SITE = ("nss_id", "tech")
DAY = 86_400_000_000
HOUR = 3_600_000_000


def reported_outages(rows: DataFrame, status: DataFrame, listing: DataFrame) -> DataFrame:
    """The outage that each row reports, from ``started_at`` to ``last_seen_at``, with its zone.

    Takes Site rows with an id of the sheets that load.  Rows without a start, with
    one after the snapshot, or of unlisted workbooks are left out.
    """
    taken = listing.select(F.col("path").alias("batch_id"), F.col("snapshot_at").alias("last_seen_at"))
    sheets = loaded_sheets(status).join(taken, "batch_id")
    sites = rows.select(
        "batch_id",
        F.col("sheet").alias("tech"),
        null_token_to_null("nss_id").alias("nss_id"),
        clean_zone(null_token_to_null("zone")).alias("zone"),
        normalize_type(null_token_to_null("site_sector")).alias("asset_type"),
        F.col("down_since").alias("started_at"),
    ).where("nss_id is not null and asset_type = 'SITE' and started_at is not null")
    return sites.join(sheets, ["batch_id", "tech"]).where("started_at <= last_seen_at")


def site_periods(outages: DataFrame) -> DataFrame:
    """One period per site, technology and workbook: ``started_at`` to ``last_seen_at``."""
    return (
        outages.groupBy(*SITE, "batch_id", "last_seen_at")
        .agg(F.min("started_at").alias("started_at"))
        .select("batch_id", *SITE, "started_at", "last_seen_at", F.lit(1).cast("long").alias("workbooks"))
    )


def join_periods(periods: DataFrame, *within: str) -> DataFrame:
    """Join periods of a site that overlap or touch, among those equal in ``within``."""
    group = [*SITE, *within]
    in_order = Window.partitionBy(*group).orderBy("started_at", "last_seen_at")
    seen = F.max("last_seen_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("started_at") <= seen, 0).otherwise(1)
    number = F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        periods.withColumn("apart", apart)
        .withColumn("outage", number)
        .groupBy(*group, "outage")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("workbooks").alias("workbooks"),
        )
        .select(*SITE, "started_at", "last_seen_at", "workbooks")
    )


def site_downtime(periods: DataFrame) -> DataFrame:
    """One row per outage: when it started and was last seen, in how many workbooks, and its hours."""
    monthly = periods.withColumn("month", F.trunc(F.col("started_at").cast("date"), "month"))
    outages = join_periods(join_periods(monthly, "month"))
    micros = F.unix_micros("last_seen_at") - F.unix_micros("started_at")
    return outages.withColumn("hours", micros / HOUR)


def _month(micros: Column) -> Column:
    """First day of the UTC month, whatever the time zone of the session."""
    return F.trunc(F.date_from_unix_date(F.floor(micros / DAY).cast("int")), "month")


def long_outage_alerts(periods: DataFrame, hours: int = 24) -> DataFrame:
    """One row per outage that lasts ``hours``, with the first snapshot that shows it did.

    Outages of a site never touch, so a snapshot within one reports it.  The two meet
    by month, which spreads the placeholder id.
    """
    due, until = F.unix_micros("started_at") + hours * HOUR, F.unix_micros("last_seen_at")
    months = F.sequence(_month(due), _month(until), F.expr("interval 1 month"))
    lasting = site_downtime(periods).where(F.col("hours") >= hours)
    lasting = lasting.select(*SITE, "started_at", due.alias("due"), until.alias("until"), F.explode(months).alias("month"))
    seen = periods.select(*SITE, F.col("last_seen_at").alias("seen_at"), _month(until).alias("month")).distinct()
    return (
        lasting.join(seen, [*SITE, "month"])
        .where(F.unix_micros("seen_at").between(F.col("due"), F.col("until")))
        .groupBy(*SITE, "started_at")
        .agg(F.min("seen_at").alias("alerted_at"))
    )


def monthly_downtime(outages: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Sites affected and hours lost per month, zone and technology.

    A site's hours are those that at least one of its outages in this zone covers;
    an outage over the end of a month counts in each month with its part there.
    Zones without a region are left out.
    """
    periods = (
        outages.groupBy("zone", *SITE, F.unix_micros("last_seen_at").alias("until"))
        .agg(F.min(F.unix_micros("started_at")).alias("since"))
        .withColumn("month", F.explode(F.sequence(_month(F.col("since")), _month(F.col("until")), F.expr("interval 1 month"))))
    )
    first, following = (F.unix_date(day).cast("long") * DAY for day in (F.col("month"), F.add_months("month", 1)))
    site = ["month", "zone", *SITE]
    parts = periods.groupBy(*site, F.least("until", following).alias("until")).agg(
        F.min(F.greatest("since", first)).alias("since")
    )
    # Of each part, what no later one covers: those end later, so only their starts matter.
    later = Window.partitionBy(*site).orderBy(F.desc("until")).rowsBetween(Window.unboundedPreceding, -1)
    alone = F.least("until", F.min("since").over(later)) - F.col("since")
    hours = parts.withColumn("micros", F.greatest(alone, F.lit(0))).groupBy(*site).agg(F.sum("micros").alias("micros"))
    return (
        filter_mapped_zones(hours.where("micros > 0").join(region_map(zone_map), "zone"))
        .groupBy("month", "region", "zone", "tech")
        .agg(F.count("*").alias("sites"), (F.sum("micros") / HOUR).alias("hours"))
    )
