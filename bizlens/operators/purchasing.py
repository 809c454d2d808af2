"""Purchase orders and the shipments of suppliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def supplier_fill_rates(purchases: DataFrame, shipments: DataFrame, as_of: date | str) -> DataFrame:
    """Share of ordered units that each supplier shipped by the promised date, per month of that date.

    Lines promised up to ``as_of`` count. Returns reduce a line's units, and a
    surplus on one line never makes up for another. Codes are compared in lower
    case without trailing spaces. Shipments are added up per purchase line
    before suppliers come in, so a large supplier is no obstacle.
    """
    lines = purchases.filter(
        (F.col("promised_date") <= F.lit(str(as_of)).cast("date")) & (F.col("quantity_ordered") > 0)
    ).select("purchase_line_id", "supplier_code", "promised_date", "quantity_ordered").distinct()
    shipped = shipments.select("shipment_id", "purchase_line_id", "shipped_date", "quantity_shipped").distinct()
    on_time = shipped.join(lines, "purchase_line_id").filter("shipped_date <= promised_date").groupBy("purchase_line_id").agg(
        F.sum(F.col("quantity_shipped").cast("long")).alias("units"))
    units = F.least(F.greatest(F.coalesce("units", F.lit(0)), F.lit(0)), F.col("quantity_ordered"))
    return lines.join(on_time, "purchase_line_id", "left").groupBy(
        F.lower(F.rtrim("supplier_code")).alias("supplier_code"), F.trunc("promised_date", "month").alias("month")
    ).agg(
        F.count("*").alias("lines"), F.sum(F.col("quantity_ordered").cast("long")).alias("ordered_units"),
        F.sum(units.cast("long")).alias("on_time_units"),
    ).withColumn("fill_rate", F.col("on_time_units") / F.col("ordered_units"))
