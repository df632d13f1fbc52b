"""Accounts: farms linked transitively by shared customer codes or the same customer name, and what
to know before calling the customer behind a code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.functions import FULL_STATUS, strip
from pondreport.operators.components import connected_components
from pondreport.operators.ponds import FARM_KEY
from pondreport.operators.purchasing import receivables_ageing
from pondreport.operators.sales import filter_item_prefix
from pondreport.session import materialize


def farm_code_groups(dimension: DataFrame) -> DataFrame:
    """Accounts: connected components of farms that share a non-blank code or customer name.

    Farms with a value in common are each linked to the smallest of them, so a hot code or
    name gives one link per farm.  A component is labelled by its smallest (customer, farm).
    """
    farms = dimension.select(*FARM_KEY, "customer_code")
    node = F.struct(F.col("customer").alias("c"), F.col("farm").alias("f"))
    values = materialize(farms.select(node.alias("node"), F.explode(F.array(
        F.when(F.col("customer_code") != "", F.concat(F.lit("code:"), F.col("customer_code"))),
        F.when(F.col("customer") != "", F.concat(F.lit("name:"), F.col("customer"))),
    )).alias("value")).where(F.col("value").isNotNull()))
    smallest = values.groupBy("value").agg(F.min("node").alias("smallest"))
    components = connected_components(values.join(smallest, "value"), "node", "smallest")
    labels = farms.select(node.alias("node")).join(components, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    with_code = labels.join(farms.select(node.alias("node"), "customer_code"), "node")
    groups = with_code.groupBy("label").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count_distinct(F.when(F.col("customer_code") != "", F.col("customer_code"))).alias("group_codes"),
    )
    out = with_code.join(groups, "label")
    return out.select(
        F.col("node.c").alias("customer"), F.col("node.f").alias("farm"),
        F.col("label.c").alias("group_customer"), F.col("label.f").alias("group_farm"),
        "group_size", "group_codes",
    )


def account_briefs(running: DataFrame, status: DataFrame, sales: DataFrame, days: int = 90) -> DataFrame:
    """Per customer code of a running farm: its running farms with their open ponds and last visit, the
    probiotics it bought in the last ``days`` days of all sales, most first, and what it still owes."""
    ponds = status.groupBy(*FARM_KEY).agg(F.count_if(F.col("status") != FULL_STATUS).alias("n_open_ponds"), F.max("latest_ts").cast("date").alias("last_visit"))
    coded = running.where("customer_code != ''").select(*FARM_KEY, "customer_code").join(ponds, FARM_KEY)
    farm = F.struct(*FARM_KEY, "n_open_ponds", "last_visit")
    farms = coded.groupBy("customer_code").agg(F.array_sort(F.collect_list(farm)).alias("farms"))
    last = sales.select(F.max("ts").cast("date")).scalar()
    lines = filter_item_prefix(sales).withColumn("_age", F.date_diff(last, F.to_date("ts"))).where(F.col("_age") < days)
    bought = lines.groupBy("customer_code", strip("item_description").alias("item")).agg(F.sum("quantity_value").cast("decimal(38,6)").alias("quantity"))
    # Sorted by the negated quantity, the greatest comes first and ties follow the item.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("quantity")).alias("less"), "item", "quantity")))
    items = bought.groupBy("customer_code").agg(F.transform(ranked, lambda x: F.struct(x["item"].alias("item"), x["quantity"].alias("quantity"))).alias("items"))
    ages = ["amount_0_30", "amount_31_60", "amount_61_90", "amount_over_90", "amount_undated"]
    owed = receivables_ageing(sales).select("customer_code", sum(F.coalesce(c, F.lit(0)) for c in ages).cast("decimal(38,6)").alias("owed"))
    none = F.array().cast("array<struct<item:string,quantity:decimal(38,6)>>")
    return farms.join(items, "customer_code", "left").join(owed, "customer_code", "left").select(
        "customer_code", "farms", F.coalesce("items", none).alias("items"), F.coalesce("owed", F.lit(0).cast("decimal(38,6)")).alias("open_amount")
    )
