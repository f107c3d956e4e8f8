"""Export the operations report to stable paths for downstream consumers.

    <output>/report.html             full report as a self-contained HTML page
    <output>/report_parts/           optional: the same page as part files, ordered by filename
    <output>/metrics.json/           JSON Lines part files: a single record of summary metrics
    <output>/stores.json/            one record per store, with `row_no`
    <output>/reorder_queue.json/     one record per reorder item, with `row_no`
    <output>/html_items.json/        page values and table rows, for custom rendering

Executors first write the full export to a hidden staging directory, so a failed write leaves the
previous export intact. Each file is then renamed into place. Nothing is deleted: stale part files
are replaced with empty files, and files with other names are left untouched.
"""

import functools
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.jobs.ingest import IngestRun, ingest
from orderloom.operators.page import render_page_lines
from orderloom.operators.report import Report, build_report, html_items, to_json_records
from orderloom.sources.filesystem import (
    SharedPath,
    TemporaryFolder,
    resolve_output_location,
)
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.warehouse import open_warehouse, read_orders, read_rejects

JSON = "json"
HTML = "html"
HTML_PARTS = "html_parts"
FORMATS = (JSON, HTML)
ALL_FORMATS = (*FORMATS, HTML_PARTS)

HTML_FILENAME = "report.html"
HTML_PARTS_DIR = "report_parts"
HTML_ITEMS = "html_items"

_HTML_PATH_BY_FORMAT = {HTML: HTML_FILENAME, HTML_PARTS: HTML_PARTS_DIR}
_PART_DIGITS = 6


@dataclass(frozen=True)
class Export:
    """Metadata for a published export: JSON section schemas and store and reorder item counts."""

    spark: SparkSession
    output: str
    schemas: Mapping[str, StructType]
    stores: int
    reorder_items: int
    pages: Collection[str]

    def paths(self) -> list[str]:
        """Return the output paths written by this export."""
        html_paths = [f"{self.output}/{page}" for page in self.pages]
        return html_paths + [
            json_path(self.output, section) for section in self.schemas
        ]

    def read(self, section: str) -> DataFrame:
        """Read an exported JSON section using its original schema."""
        return self.spark.read.json(
            json_path(self.output, section), self.schemas[section]
        )


def json_path(output_dir: str, section: str) -> str:
    """Return the directory containing a section's JSON Lines files."""
    return f"{output_dir}/{section}.json"


def export_report(
    spark: SparkSession,
    warehouse_path: str,
    output_dir: str,
    formats: Collection[str] = FORMATS,
) -> Export:
    """Export the report for `warehouse_path` to `output_dir` without modifying the tables."""
    return export_snapshot(open_warehouse(spark, warehouse_path), output_dir, formats)


def export_snapshot(
    snapshot: Snapshot, output_dir: str, formats: Collection[str] = FORMATS
) -> Export:
    """Export the report for a specific warehouse snapshot."""
    return export_tables(
        read_orders(snapshot), read_rejects(snapshot), output_dir, formats
    )


def export_tables(
    orders: DataFrame,
    rejects: DataFrame,
    output_dir: str,
    formats: Collection[str] = FORMATS,
) -> Export:
    """Export the report for the given tables, overwriting or clearing all previous formats."""
    if not formats or set(formats) - set(ALL_FORMATS):
        raise ValueError(
            f"Choose one or more of the formats {ALL_FORMATS}, not {formats!r}"
        )
    spark = orders.sparkSession
    output_dir = resolve_output_location(orders.sparkSession, output_dir)
    observations, sections = Report(Observation(), Observation(), Observation()), {}
    pages = [
        page
        for file_format, page in _HTML_PATH_BY_FORMAT.items()
        if file_format in formats
    ]
    with scratch_scope(), TemporaryFolder(spark, output_dir, "_edition") as staging_dir:
        section_observations = zip(build_report(orders, rejects), observations)
        report = Report(
            *(
                df.observe(obs, F.count("*").alias("n"))
                for df, obs in section_observations
            )
        )
        if pages:
            report = Report(*map(materialize, report))
            for page in pages:
                render_page_lines(html_items(report)).write.text(
                    f"{staging_dir}/{page}"
                )
            sections[HTML_ITEMS] = html_items(report).orderBy("section", "row_no")
        if JSON in formats:
            sections |= to_json_records(report)

        @inheritable_thread_target(spark)
        def write_section(section: str) -> None:
            sections[section].write.json(json_path(staging_dir, section))

        # Write sections concurrently, since no single section saturates the cluster.
        with ThreadPoolExecutor(len(sections)) as pool:
            list(pool.map(write_section, sections))
        _publish_staged_export(staging_dir, SharedPath(spark, output_dir))
    schemas = {section: df.schema for section, df in sections.items()}
    store_count = observations.stores.get["n"]
    reorder_item_count = observations.reorder_queue.get["n"]
    return Export(spark, output_dir, schemas, store_count, reorder_item_count, pages)


def ingest_and_report(
    spark: SparkSession,
    source: DataFrame | str,
    warehouse_path: str,
    output_dir: str,
    formats: Collection[str] = FORMATS,
) -> tuple[IngestRun, Export]:
    """Run the daily job: ingest the input files, then report on the resulting snapshot."""
    run = ingest(spark, source, warehouse_path)
    return run, export_snapshot(run.tables, output_dir, formats)


def read_json_export(result: Export) -> DataFrame:
    """Union the JSON report sections with a `section` column, filling missing columns with null."""
    section_dfs = (
        result.read(section).select(F.lit(section).alias("section"), "*")
        for section in Report._fields
    )
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )


def audit_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a full export as a downstream consumer would and return one row of counts and totals."""

    def aggregate_section(name: str, schema: str, **agg_exprs: str) -> DataFrame:
        section_df = spark.read.json(json_path(output_dir, name), schema)
        return section_df.agg(
            *(F.expr(expr).alias(column) for column, expr in agg_exprs.items())
        )

    money_type = "decimal(38,2)"
    html_row_count = F.sum(F.regexp_count("value", F.lit("<tr><td>")))
    audit_df, *summary_dfs = [
        spark.read.text(f"{output_dir}/{HTML_FILENAME}").agg(
            html_row_count.alias("page_rows")
        ),
        aggregate_section(
            "metrics",
            "orders bigint, gross_revenue string, rejected_records bigint",
            metrics_records="count(*)",
            orders="max(orders)",
            gross_revenue=f"max(gross_revenue::{money_type})",
            rejected_records="max(rejected_records)",
        ),
        aggregate_section(
            "stores",
            "margin string",
            store_records="count(*)",
            store_margin=f"coalesce(sum(margin::{money_type}), 0)",
        ),
        aggregate_section(
            "reorder_queue",
            "stock_gap int",
            queue_records="count(*)",
            total_stock_gap="coalesce(sum(stock_gap), 0)",
        ),
    ]
    for summary_df in summary_dfs:
        audit_df = audit_df.select(
            "*", F.inline(F.array(summary_df.select(F.struct("*")).scalar()))
        )
    count_cols = ("metrics_records", "store_records", "queue_records", "page_rows")
    return audit_df.select(*count_cols, *audit_df.drop(*count_cols).columns)


def _publish_staged_export(staging_dir: SharedPath, output_dir: SharedPath) -> None:
    def publish_file(parts: list[SharedPath], target: SharedPath) -> None:
        (
            parts[0] if len(parts) == 1 else (staging_dir / "joined").join(parts)
        ).publish_as(target)

    def publish_directory(name: str, suffix: str) -> None:
        parts = list(staging_dir.matches(f"{name}/part-*"))
        target_dir = output_dir / name
        for index, part in enumerate(parts):
            publish_file([part], target_dir / f"part-{index:0{_PART_DIGITS}}{suffix}")
        for stale_part in list(
            target_dir.matches(f"part-{'[0-9]' * _PART_DIGITS}{suffix}")
        )[len(parts) :]:
            publish_file([], stale_part)

    for section in (*Report._fields, HTML_ITEMS):
        publish_directory(f"{section}.json", ".json")
    publish_directory(HTML_PARTS_DIR, ".html")
    if (html_parts := list(staging_dir.matches(f"{HTML_FILENAME}/part-*"))) or (
        output_dir / HTML_FILENAME
    ).exists():
        publish_file(html_parts, output_dir / HTML_FILENAME)
