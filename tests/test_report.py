"""Tests for the KPIs, the reorder queue and their exports, with hand-computed expected results."""

import json
import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.functions.display import format_money
from orderloom.jobs import export
from orderloom.jobs.merge import upsert_orders
from orderloom.jobs.views import publish_views, register_views, drop_views
from orderloom.operators import inventory, kpis
from orderloom.plans import reporting
from orderloom.sources.filesystem import SharedPath
from orderloom.sources.snapshots import Snapshot
from tests.support import (
    day,
    order,
    create_orders_df,
    collect_sorted_rows,
    settings,
    table,
    update,
    create_updates_df,
)


def read_exported_records(output_dir, section):
    """Read an exported section's records without Spark, sorted by `row_no`."""
    parts = Path(output_dir, f"{section}.json").glob("part-*")
    lines = [line for part in parts for line in part.read_bytes().splitlines()]
    return sorted(map(json.loads, lines), key=lambda record: record["row_no"])


def test_average_is_scaled_before_rounding(spark):
    orders_df = create_orders_df(
        spark, *(order(f"A{n}", fulfillment_days=1 + (n == 0)) for n in range(200))
    )
    assert kpis.operations_kpis(orders_df).first().average_fulfillment_days == 1.0


def test_reorder_queue_uses_only_latest_reading_per_store(spark):
    orders_df = create_orders_df(
        spark,
        order("Z", store_id="restocked", inventory_on_hand=1, order_date=day(1)),
        order("B", store_id="restocked", inventory_on_hand=50, order_date=day(2)),
        order("R9", store_id="same day", inventory_on_hand=4, category="Moved"),
        order("R10", store_id="same day", inventory_on_hand=1),
        order("C", store_id="at the level", inventory_on_hand=5),
    )
    assert collect_sorted_rows(inventory.reorder_queue(orders_df)) == [
        (1, "same day", "kettle", "Moved", 4, 5, 6, 1),
        (2, "at the level", "kettle", "Kitchen", 5, 5, 3, 0),
    ]
    assert kpis.operations_kpis(orders_df).first().low_stock_lines == 4


def test_category_filter_preserves_priorities(spark):
    queue_df = inventory.reorder_queue(
        create_orders_df(
            spark,
            order("A", inventory_on_hand=0),
            order("B", inventory_on_hand=1, product_id="hose", category="Garden"),
        )
    )

    def collect_priorities(categories):
        return collect_sorted_rows(
            inventory.filter_by_categories(queue_df, categories), "priority"
        )

    assert collect_priorities(None) == [(1,), (2,)]
    assert collect_priorities(["Garden", "Garden", "kitchen"]) == [(2,)]
    assert collect_priorities([]) == []


def test_register_views_is_lazy_and_replaces_existing_views(spark):
    empty_rejects_df = table(spark, "quality_rejects", [])
    register_views(create_orders_df(spark, order("A")), empty_rejects_df)
    orders_df = create_orders_df(
        spark, *(order(f"A{n}", store_id=f"s{n}", quantity=n) for n in range(40))
    )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "publishing")
    register_views(orders_df, empty_rejects_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("publishing")
    rows = spark.sql("SELECT units FROM store_performance").collect()
    assert [row.units for row in rows] == list(reversed(range(40)))


def test_another_session_reads_current_queue_from_global_temp_view(spark, location):
    dashboard_session = spark.newSession()
    publish_views(upsert_orders(create_updates_df(spark, update(1, "A")), location))
    assert (
        collect_sorted_rows(dashboard_session.table("global_temp.reorder_queue")) == []
    )

    upsert_orders(
        create_updates_df(spark, update(2, "A", inventory_on_hand=1)), location
    )
    for queue_df in (
        dashboard_session.table("global_temp.reorder_queue"),
        spark.table("reorder_queue"),
    ):
        assert collect_sorted_rows(queue_df, "product_id", "stock_gap") == [
            ("kettle", 4)
        ]

    drop_views(spark)
    assert not dashboard_session.catalog.tableExists("global_temp.reorder_queue")


def test_format_money_preserves_precision(spark):
    amounts = list(
        map(Decimal, ["0", "-5", "999.5", "-1234.05", "21474836469978525163.53"])
    )
    df = spark.createDataFrame(
        [(amount,) for amount in amounts], "amount decimal(38,2)"
    )
    formatted = df.select(format_money(F.col("amount"))).collect()
    assert [row[0] for row in formatted] == [
        "$" + format(amount, ",.2f") for amount in amounts
    ]


def test_export_preserves_values_escapes_html_and_overwrites_previous_export(
    spark, location, tmp_path
):
    output_dir = str(tmp_path / "not" / "there yet")
    # Synthetic XSS payload with special characters.
    store_id = "<script>alert('&\"')</script>\n\xe9"
    upsert_orders(
        create_updates_df(spark, update(1, "A", inventory_on_hand=0)), location
    )
    export.export_report(spark, location, output_dir)
    correction = update(2, "A", store_id=store_id, quantity=1, unit_price="1000.10")
    snapshot = upsert_orders(
        create_updates_df(spark, correction, update(2, "B")), location
    )

    result = export.export_report(spark, location, output_dir)

    assert (result.stores, result.reorder_items) == (2, 0)
    assert Snapshot(spark, location).commit_no == snapshot.commit_no
    (metrics,) = spark.read.json(f"{output_dir}/metrics.json").collect()
    assert metrics.asDict() == {
        "row_no": 1,
        "orders": 2,
        "gross_revenue": "1030.10",
        "gross_margin": "1006.10",
        "low_stock_lines": 0,
        "average_fulfillment_days": 2.0,
        "rejected_records": 0,
    }
    assert [
        record["store_id"] for record in read_exported_records(output_dir, "stores")
    ] == [store_id, "north"]
    assert read_exported_records(output_dir, "reorder_queue") == []

    page = Path(output_dir, "report.html").read_text()
    assert page.startswith("<!DOCTYPE html>") and page.endswith("</html>\n")
    assert "<script>" not in page
    assert (
        page.index("<dd>$1,030.10</dd>")
        < page.index("&lt;script&gt;")
        < page.index("north")
    )


def test_export_clears_previous_output_only_on_success(spark, tmp_path):
    def export_stores(
        store_count, formats, rejects_df=table(spark, "quality_rejects", [])
    ):
        orders_df = create_orders_df(
            spark, *(order(f"A{n}", store_id=f"s{n}") for n in range(store_count))
        )
        export.export_tables(orders_df, rejects_df, str(tmp_path), formats)

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        export_stores(9, export.FORMATS)
    page = (tmp_path / "report.html").read_text()
    assert re.findall(r"<td>s(\d)</td>", page) == list("012345678") and page.endswith(
        "</html>\n"
    )
    (tmp_path / "stores.json" / "notes.txt").write_text("mine")

    failing_df = spark.range(1).filter(F.raise_error("disk on fire").isNull())
    with pytest.raises(Exception, match="disk on fire"):
        export_stores(1, [export.JSON], failing_df)
    assert len(read_exported_records(tmp_path, "stores")) == 9

    export_stores(1, [export.JSON])
    assert len(read_exported_records(tmp_path, "stores")) == 1
    assert (tmp_path / "report.html").read_text() == ""
    assert (tmp_path / "stores.json" / "notes.txt").read_text() == "mine"
    assert not list(tmp_path.glob("_*"))


def test_html_parts_are_published_in_order_without_copying(
    spark, small_data, tmp_path, monkeypatch
):
    def read_parts():
        return [
            part.read_bytes().decode()
            for part in sorted(tmp_path.glob("report_parts/part-*"))
        ]

    with monkeypatch.context() as patch:
        patch.setattr(reporting, "empty_location", lambda _: str(tmp_path))
        patch.setattr(
            SharedPath, "join", lambda *_: pytest.fail("The parts were copied")
        )
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
            items = reporting.export_report_html(spark, small_data).collect()
    items.sort(key=lambda item: (item.section != "stores", item.row_no))
    html_rows = [item.html for item in items if item.section != "metrics"]
    page = "".join(read_parts())
    assert (
        len(read_parts()) > 1
        and page.startswith("<!DOCTYPE html>")
        and page.endswith("</html>\n")
    )
    assert html_rows and re.findall(r"<tr><td>.*?</tr>", page, re.DOTALL) == html_rows

    tables = create_orders_df(spark, order("A")), table(spark, "quality_rejects", [])
    export.export_tables(*tables, str(tmp_path), [export.HTML, export.HTML_PARTS])
    assert "".join(read_parts()) == (tmp_path / "report.html").read_text()


def test_export_rejects_unknown_format(spark, location):
    with pytest.raises(ValueError, match="formats"):
        export.export_snapshot(Snapshot(spark, location), location, ["pdf"])
