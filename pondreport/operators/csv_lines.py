"""The sectioned CSV of the report as a DataFrame of numbered lines.

Layout: 'Selected Date Range,<start> to <end>', a blank line, then per zone
its name, the header, one line per farm and a blank line.  Farm lines are
numbered by a distributed global sort; the few zone lines get their numbers
arithmetically from per-zone farm counts, so no step funnels all lines
through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.operators.ordering import number_rows


def csv_cell(c: Column) -> Column:
    """Quote a cell only if it holds a comma, double quote, CR or LF; inner quotes are doubled."""
    needs = c.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def plain_number(c: Column) -> Column:
    """Decimal as text in plain notation without trailing zeros: '7', '2.5', '-3', '0'."""
    text = c.cast("decimal(38,6)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.when(text.contains("."), trimmed).otherwise(text)


def item_quantities() -> Column:
    """A farm row's quantity of every item, in item order, from what its code
    ``bought`` and the number of items, ``n_items``."""
    none = F.lit(0).cast("decimal(38,6)")
    bought = F.col("bought")
    position = lambda i: F.coalesce(F.get(bought, i)["item_pos"], F.lit(0))
    filled = F.flatten(F.transform(bought, lambda x, i: F.concat(F.array_repeat(none, x["item_pos"] - position(i - 1) - 1), F.array(x["quantity"].cast("decimal(38,6)")))))
    return F.coalesce(F.concat(filled, F.array_repeat(none, (F.col("n_items") - position(F.size(bought) - 1)).cast("int"))), F.array_repeat(none, F.col("n_items")))


def _farm_cells() -> Column:
    quantities = F.array_join(F.transform(item_quantities(), plain_number), ",")
    return F.concat_ws(",", csv_cell(F.col("customer")), csv_cell(F.col("farm")), quantities, plain_number(F.col("total")))


def _header(items: DataFrame) -> Column:
    """The header line; it holds every item label, as one line of the file must."""
    labels = F.array_sort(F.collect_list(F.struct("item_pos", csv_cell(F.col("label")).alias("cell"))))
    line = F.concat_ws(",", F.lit("Customer Name"), F.lit("Farm Name with Code"), F.transform(labels, lambda x: x["cell"]), F.lit("Total"))
    return items.select(line).scalar()


def _title(start: dt.date, end: dt.date) -> str:
    return f"Selected Date Range,{start.isoformat()} to {end.isoformat()}"


def ordered_lines(rows: DataFrame, items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Export lines with sort keys (section, kind, customer, farm) instead of numbers.

    Sorting by the keys gives the file's line order; this is all a file
    writer needs, so no numbering pass is spent on it.
    """
    spark = rows.sparkSession
    key = "section int, kind int, customer string, farm string, line string"
    farm_lines = rows.select(
        F.col("zone_pos").cast("int").alias("section"), F.lit(2).alias("kind"), "customer", "farm", _farm_cells().alias("line")
    )
    zones = rows.select("zone", "zone_pos").distinct()
    zone_lines = zones.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("kind"), csv_cell(F.col("zone")).alias("line")),
                F.struct(F.lit(1).alias("kind"), _header(items).alias("line")),
                F.struct(F.lit(3).alias("kind"), F.lit("").alias("line")),
            )
        ).alias("l"),
        F.col("zone_pos").cast("int").alias("section"),
    ).select("section", "l.kind", F.lit("").alias("customer"), F.lit("").alias("farm"), "l.line")
    title = spark.createDataFrame([(0, 0, "", "", _title(start, end)), (0, 1, "", "", "")], key)
    return title.where(rows.exists()).unionByName(zone_lines).unionByName(farm_lines)


def sectioned_lines(rows: DataFrame, items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Numbered lines of the export from the farm rows of a report run
    (zone, zone_pos, customer, farm, bought, n_items, total).

    Cells are taken from each farm's quantities by position, never by column
    name, so labels that differ only in case stay distinct.
    """
    spark = rows.sparkSession
    farm_lines = rows.select("zone_pos", "customer", "farm", _farm_cells().alias("line"))
    numbered = number_rows(farm_lines, ["zone_pos", "customer", "farm"], "_g")
    farm_out = numbered.select((F.col("_g") + 3 * F.col("zone_pos") + 1).alias("line_no"), "line")

    per_zone = rows.groupBy("zone", "zone_pos").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("zone_pos").rowsBetween(Window.unboundedPreceding, 0)
    per_zone = per_zone.withColumn("_cum", F.sum("_n").over(upto))
    name_line = 3 * F.col("zone_pos") + F.col("_cum") - F.col("_n")
    zone_out = per_zone.select(
        F.explode(
            F.array(
                F.struct(name_line.alias("line_no"), csv_cell(F.col("zone")).alias("line")),
                F.struct((name_line + 1).alias("line_no"), _header(items).alias("line")),
                F.struct((3 * F.col("zone_pos") + 2 + F.col("_cum")).alias("line_no"), F.lit("").alias("line")),
            )
        ).alias("l")
    ).select("l.line_no", "l.line")
    title = spark.createDataFrame([(1, _title(start, end)), (2, "")], "line_no long, line string")
    lines = title.where(rows.exists()).unionByName(zone_out).unionByName(farm_out)
    return lines.select(F.col("line_no").cast("long"), "line")


def unique_column_names(labels: list[str]) -> list[str]:
    """Labels as column names that stay unique when compared ignoring case.

    A label equal, ignoring case, to an earlier one gets ``_<position>``
    appended (positions start at 1), because Spark and most file formats
    resolve column names without regard to case.
    """
    seen: set[str] = {"zone", "customer name", "farm name with code", "total"}
    names = []
    for pos, label in enumerate(labels, start=1):
        name = label if label.lower() not in seen else f"{label}_{pos}"
        seen.add(name.lower())
        names.append(name)
    return names


def zone_table_rows(rows: DataFrame, item_labels: list[tuple[str, str]]) -> DataFrame:
    """Per-zone table rows as text cells (customer, farm, items, Total), with ``zone``.

    Numbers use the same plain notation as the sectioned export.  Columns are
    positional: duplicate-in-case labels are made unique with ``_<pos>``.
    """
    names = unique_column_names([label for _, label in item_labels])
    cells = [plain_number(F.col("_cells")[i]).alias(name) for i, name in enumerate(names)]
    return rows.withColumn("_cells", item_quantities()).select(
        "zone", F.col("customer").alias("Customer Name"), F.col("farm").alias("Farm Name with Code"),
        *cells, plain_number(F.col("total")).alias("Total"),
    )
