"""Render the report items as a self-contained HTML page, in ordered lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.report import Report

# Display labels for the metrics and for the columns of both tables.
_METRIC_LABELS = [
    "Orders",
    "Revenue",
    "Margin",
    "Low-stock lines",
    "Mean fulfillment time",
    "Rejected records",
]
_STORE_HEADINGS = ["Store", "Orders", "Units", "Revenue", "Margin", "Mean time"]
_QUEUE_HEADINGS = ["Store", "Product", "Category", "Stock", "Level", "Sold", "Action"]

_PAGE_START = """<!DOCTYPE html>
<html lang="en">
<meta charset="utf-8">
<title>Sales and stock report</title>
<style>
body { font-family: sans-serif; margin: 2rem; }
dl { display: flex; flex-wrap: wrap; gap: 2rem; }
dd { margin: 0; font-size: 1.5rem; }
th, td { padding: 0.2rem 1rem 0.2rem 0; text-align: left; }
.risk { color: darkred; font-weight: bold; }
</style>
<h1>Sales and stock report</h1>"""


def _table_start(title: str, headings: list[str]) -> str:
    return f"<h2>{title}</h2>\n<table>\n<tr><th>{'</th><th>'.join(headings)}</th></tr>"


# The markup preceding each section, followed by the page's closing markup.
_PAGE_TEMPLATE = [
    f"{_PAGE_START}\n<dl>",
    "</dl>\n" + _table_start("Stores", _STORE_HEADINGS),
    "</table>\n" + _table_start("To reorder", _QUEUE_HEADINGS),
    "</table>\n</html>",
]


def render_page_lines(items: DataFrame) -> DataFrame:
    """Return one HTML column, sorted so its part files concatenate in name order into the page."""
    label = F.try_element_at(F.lit(_METRIC_LABELS), F.col("row_no").try_cast("int"))
    metric_html = F.format_string("<div><dt>%s</dt><dd>%s</dd></div>", label, "html")
    content = items.select(
        (F.array_position(F.lit(list(Report._fields)), F.col("section")) - 1).alias(
            "section_no"
        ),
        F.when(F.col("section") == "metrics", metric_html)
        .otherwise(F.col("html"))
        .alias("html"),
        "row_no",
    )
    template = items.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(_PAGE_TEMPLATE)).alias("section_no", "html"),
        F.lit(0).alias("row_no"),
    )
    return content.unionByName(template).orderBy("section_no", "row_no").select("html")
