"""Resumable end-to-end pipeline from source extraction to reports and analyses."""

import logging
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import require_no_violations
from starmart.operators.tables import row_counts, union_all
from starmart.plans import extract
from starmart.plans.analyses import ANALYSES
from starmart.plans.database_load import load_published
from starmart.plans.refresh import refresh_warehouse
from starmart.plans.report_bundle import REPORT_GROUPS, store_reports
from starmart.session import run_concurrently
from starmart.settings import DEFAULTS, Settings
from starmart.sources import files
from starmart.sources.csv_files import read_csv_text
from starmart.sources.databases import Source, StagedSource, Target
from starmart.sources.staging import Staging
from starmart.sources.stored import SnapshotTable
from starmart.warehouse.star import Star, read_published_star

log = logging.getLogger(__name__)

Stage = Callable[[], DataFrame]

_DOCUMENT_INPUT = "department_docs"
_OUTPUT_SUMMARY_SCHEMA = "output string, row_count bigint"


@dataclass(frozen=True)
class EndToEndRun:
    """A pipeline that writes the extracts, warehouse, reports and analyses under ``folder``.

    ``database`` supplies the employee and student ``tables``, and ``documents`` the departments;
    both default to the staged tables. If ``target`` is set, a final stage loads the ten tables
    into it. Each stage reads only what earlier stages persisted, and writes a completion record as
    its last step. Independent stages run concurrently. Rerunning in the same folder skips
    completed stages, so a fresh run needs a new folder.
    """

    staging: Staging
    folder: str
    settings: Settings = DEFAULTS
    database: Source | None = None
    documents: DataFrame | None = None
    tables: Mapping[str, str] = field(default_factory=extract.DATABASE_TABLES.copy)
    target: Target | None = None

    def run(self) -> DataFrame:
        """Run pending stages and return each output's stage, row count and ``reused`` flag."""
        self._require_same_settings()
        stage_batches: list[dict[str, Stage]] = [
            {
                "extract_tables": self._extract_tables,
                "extract_documents": self._extract_documents,
            },
            {"refresh": self._refresh},
            {
                "reports": self._store_reports,
                **{
                    analysis: partial(self._store_analysis, analysis)
                    for analysis in ANALYSES
                },
                **({"load": self._load} if self.target else {}),
            },
        ]
        summaries = []
        for batch in stage_batches:
            stage_tasks = [
                partial(self._finish, name, stage) for name, stage in batch.items()
            ]
            summaries += run_concurrently(self.staging.spark, stage_tasks)
        return union_all(
            summary_df.select(F.lit(position).alias("position"), "*")
            for position, summary_df in enumerate(summaries, 1)
        )

    def _finish(self, name: str, stage: Stage) -> DataFrame:
        """Run the stage unless it has already completed, and return its completion record."""
        progress_table = self._record(name)
        reused = bool(progress_table.published())
        log.info("%s stage %s", "skipping the finished" if reused else "starting", name)
        if not reused:
            progress_table.replace(stage().toDF("output", "row_count"))
        return progress_table.read().select(
            F.lit(name).alias("stage"), "*", F.lit(reused).alias("reused")
        )

    def _record(self, stage_name: str) -> SnapshotTable:
        return SnapshotTable(
            self.staging.spark,
            self._path("progress", stage_name),
            _OUTPUT_SUMMARY_SCHEMA,
        )

    def _require_same_settings(self) -> None:
        spark = self.staging.spark
        settings_dir = self._path("progress", "settings")
        marker = f"as-of-{self.settings.as_of}-seed-{self.settings.seed}"
        if date_formats := self.settings.date_forms:
            marker += f"-date-forms-{zlib.crc32(repr(date_formats).encode()):08x}"
        existing_markers = files.list_names(spark, settings_dir)
        if not existing_markers:
            files.create_marker(spark, files.join_path(settings_dir, marker))
        elif existing_markers != [marker]:
            raise ValueError(
                f"the run in {self.folder} was started with {existing_markers[0]}"
            )

    def _extract_tables(self) -> DataFrame:
        """Extract source tables. Missing ones fall back to staged input and are labeled as such."""
        source = self.database or StagedSource(self.staging)
        staging_dir = self._path("staging")
        reconciliation_df = extract.extract_tables(
            self.staging.spark, source, staging_dir, self.tables
        )
        require_no_violations(
            reconciliation_df.filter(~F.col("matches")),
            "extracts differ from their source",
        )
        fallback_counts = (
            row_counts(
                {f"{name} (staged, as the source lacks {table})": self.staging[name]}
            )
            for name, table in self.tables.items()
            if not source.exists(table)
        )
        extracted_counts = reconciliation_df.select(
            "source_table", "extracted_rows"
        ).toDF("table_name", "row_count")
        return union_all([extracted_counts, *fallback_counts])

    def _extract_documents(self) -> DataFrame:
        documents_df = (
            self.staging[_DOCUMENT_INPUT] if self.documents is None else self.documents
        )
        path = extract.csv_path(self._path("staging"), _DOCUMENT_INPUT)
        if extract.extract_documents(documents_df, path).written:
            documents_df = read_csv_text(self.staging.spark, path)
        return row_counts({_DOCUMENT_INPUT: documents_df})

    def _refresh(self) -> DataFrame:
        """Refresh the warehouse. An empty source yields no rows, even if a stale extract exists."""
        summaries = (
            self._record(stage).read()
            for stage in ("extract_tables", "extract_documents")
        )
        counts = dict(union_all(summaries).collect())
        sources = {**self.tables, _DOCUMENT_INPUT: _DOCUMENT_INPUT}
        extract_paths = {
            name: extract.csv_path(self._path("staging"), name)
            for name, table in sources.items()
            if counts.get(table)
        }
        empty_inputs = [
            name for name, table in sources.items() if counts.get(table) == 0
        ]
        inputs = replace(
            self.staging.with_locations(extract_paths),
            empty=empty_inputs,
            csv_line_breaks=True,
        )
        return refresh_warehouse(inputs, self._path("warehouse"), self.settings)

    def _load(self) -> DataFrame:
        summary_df = load_published(
            self.staging.spark, self._path("warehouse"), self.target
        )
        return summary_df.select("table_name", "row_count")

    def _store_reports(self) -> DataFrame:
        output_dir = self._path("reports")
        summary_df = store_reports(
            self.staging.spark, self._star(), REPORT_GROUPS, output_dir
        )
        return summary_df.select("report", "row_count")

    def _store_analysis(self, analysis: str) -> DataFrame:
        run_analysis = ANALYSES[analysis]
        output_dir = self._path("analyses")
        return row_counts(
            run_analysis(
                self.staging.spark, self._star(), output_dir, self.settings.seed
            )
        )

    def _star(self) -> Star:
        return read_published_star(self.staging.spark, self._path("warehouse"))

    def _path(self, *parts: str) -> str:
        return files.join_path(self.folder, *parts)
