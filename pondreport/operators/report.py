"""The zone sales report: zones, farm rows, item quantities and its display forms.

Shape of the plan, whatever the data size:

* sales are filtered and summed per (customer code, description) before any
  join, so a code holding a large share of lines is collapsed map-side;
* per code, the item quantities become one array in item order, plus the
  code's total;
* running farms join that per-code row once; the farm x item grid is only
  produced afterwards by exploding that array, filled with zeros, so there is
  no cross join and no limit on the number of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import strip
from pondreport.operators.csv_lines import item_quantities, unique_column_names
from pondreport.operators.dimension import usable_zone
from pondreport.operators.ponds import FARM_KEY

ALL_FARMS_ZONE = "All Farms"
QUANTITY_OUT = "double"


def report_zones(running: DataFrame, zones: list[str] | None = None) -> DataFrame:
    """Zones the report shows, with ``zone_pos``.

    By default every usable zone of a running farm in code-point order
    ('10' before '2', upper before lower case).  An explicit list keeps its
    own order, skips unknown names and, when empty, selects nothing.  The
    numbering window runs over the distinct zones only.
    """
    distinct = running.where(usable_zone()).select(F.col("report_zone").alias("zone")).distinct()
    if zones is None:
        order: Column = F.col("zone")
    else:
        wanted = list(dict.fromkeys(zones))
        if not wanted:
            return distinct.where(F.lit(False)).select("zone", F.lit(0).alias("zone_pos"))
        distinct = distinct.where(F.col("zone").isin(*wanted))
        order = F.array_position(F.array(*[F.lit(z) for z in wanted]), F.col("zone"))
    return distinct.select("zone", F.row_number().over(Window.orderBy(order)).cast("int").alias("zone_pos"))


def reported_farms(running: DataFrame, zones: list[str] | None = None) -> DataFrame:
    """Running farms placed in their report zone.

    Farms without a usable zone are left out, unless no running farm has
    one: then every running farm is shown under 'All Farms', position 1.
    """
    any_usable = running.where(usable_zone()).exists()
    chosen = report_zones(running, zones).withColumnRenamed("zone", "report_zone")
    placed = running.join(chosen, "report_zone", "left")
    fallback = placed.where(~any_usable).select(
        F.lit(ALL_FARMS_ZONE).alias("zone"), F.lit(1).alias("zone_pos"), *FARM_KEY, "customer_code"
    )
    zoned = placed.where(any_usable & F.col("zone_pos").isNotNull()).select(
        F.col("report_zone").alias("zone"), "zone_pos", *FARM_KEY, "customer_code"
    )
    return zoned.unionByName(fallback)


def code_quantities(quantities: DataFrame, items: DataFrame) -> DataFrame:
    """Per non-blank customer code: the quantities of the items it bought, in item order,
    and their total.

    Only unpadded descriptions equal an item, so padded ones contribute to neither.
    """
    matched = quantities.where(F.col("customer_code") != "").join(items.select("item_pos", F.col("item").alias("item_description")), "item_description")
    return matched.groupBy("customer_code").agg(
        F.array_sort(F.collect_list(F.struct("item_pos", "quantity"))).alias("bought"),
        F.sum("quantity").alias("code_total"),
    )


def farm_rows(farms: DataFrame, per_code: DataFrame, items: DataFrame) -> DataFrame:
    """Reported farms with their code's quantities and total (0 when nothing matched)."""
    joined = farms.join(per_code, "customer_code", "left")
    return joined.withColumn("total", F.coalesce("code_total", F.lit(0).cast("decimal(38,6)"))).drop("code_total").withColumn(
        "n_items", items.select(F.coalesce(F.max("item_pos"), F.lit(0))).scalar()
    )


def zone_sales_report_long(rows: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (reported farm, item): the quantity its code bought and the farm total."""
    exploded = rows.select("zone", "zone_pos", *FARM_KEY, "total", F.posexplode(item_quantities()).alias("_i", "_quantity"))
    return exploded.join(items.select("item_pos", "item"), F.col("item_pos") == F.col("_i") + 1).select(
        "zone",
        F.col("zone_pos").cast("int").alias("zone_pos"),
        *FARM_KEY,
        F.col("item_pos").cast("int").alias("item_pos"),
        "item",
        F.col("_quantity").cast(QUANTITY_OUT).alias("quantity"),
        F.col("total").cast(QUANTITY_OUT).alias("total"),
    )


def zone_sales_report_wide(rows: DataFrame, item_labels: list[tuple[str, str]], numeric: bool = True) -> DataFrame:
    """The display form: one row per farm, one column per item label, then Total.

    ``item_labels`` holds (item, label) pairs in item order.  Labels never
    collide with the fixed columns; a label equal to an earlier one ignoring
    case gets ``_<item_pos>`` so that the columns can be resolved and written.
    """
    names = unique_column_names([label for _, label in item_labels])
    out = QUANTITY_OUT if numeric else "decimal(38,6)"
    cells = [F.col("_cells")[i].cast(out).alias(label) for i, label in enumerate(names)]
    return rows.withColumn("_cells", item_quantities()).select(
        "zone", F.col("zone_pos").cast("int").alias("zone_pos"),
        F.col("customer").alias("Customer Name"), F.col("farm").alias("Farm Name with Code"),
        *cells, F.col("total").cast(out).alias("Total"),
    )


def zone_totals(rows: DataFrame) -> DataFrame:
    """Per reported zone: farms, the sum of their totals and farms that bought nothing."""
    return rows.groupBy("zone", "zone_pos").agg(
        F.count(F.lit(1)).alias("n_farms"),
        F.sum("total").cast(QUANTITY_OUT).alias("sum_total"),
        F.count_if(F.col("total") == 0).alias("n_zero"),
    ).select("zone", F.col("zone_pos").cast("int").alias("zone_pos"), "n_farms", "sum_total", "n_zero")


def zone_item_totals(farms: DataFrame, quantities: DataFrame, items: DataFrame) -> DataFrame:
    """Per reported zone and item: the quantity its farms' codes bought and how many farms bought it.

    Farms are counted per zone and code and multiplied with the code's quantity, so the
    farm x item grid is never built.  Items that a zone did not buy stand with 0.
    """
    zone = ["zone", "zone_pos"]
    codes = farms.where(F.col("customer_code") != "").groupBy(*zone, "customer_code").agg(F.count(F.lit(1)).alias("n"))
    bought = quantities.join(items.select("item_pos", F.col("item").alias("item_description")), "item_description")
    sums = codes.join(bought, "customer_code").groupBy(*zone, "item_pos").agg(
        F.sum(F.col("quantity") * F.col("n")).alias("quantity"), F.sum(F.when(F.col("quantity") != 0, F.col("n"))).alias("n_buying_farms")
    )
    last = items.select(F.max("item_pos")).scalar()
    cells = farms.select(*zone).distinct().where(items.exists()).select(*zone, F.explode(F.sequence(F.lit(1), last)).alias("item_pos"))
    filled = cells.join(items.select("item_pos", "item"), "item_pos").join(sums, [*zone, "item_pos"], "left")
    return filled.select(
        "zone", F.col("zone_pos").cast("int").alias("zone_pos"), F.col("item_pos").cast("int").alias("item_pos"), "item",
        F.coalesce(F.col("quantity").cast(QUANTITY_OUT), F.lit(0.0)).alias("quantity"), F.coalesce("n_buying_farms", F.lit(0)).cast("long").alias("n_buying_farms"),
    )
