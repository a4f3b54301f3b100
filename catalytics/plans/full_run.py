"""Resumable pipeline that runs the load, questions, models and dashboard stages in order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from catalytics.functions.sql import literal, to_aliased_columns
from catalytics.models.forest import ForestSettings
from catalytics.operators.grids import combine_single_rows
from catalytics.plans import (
    dashboard,
    load,
    model_comparison,
    quality_report,
    question_report,
)
from catalytics.sources import files
from catalytics.sources.export import ExportOptions
from catalytics.sources.tables import TableSet

# Each stage after the load reads only the stored tracks and writes to a directory named after it.
STAGES = ("load", "questions", "models", "dashboard")

PROGRESS_FILE = "finished_stages.txt"


@dataclass(frozen=True)
class CatalogueRun:
    """A full pipeline run over one CSV export, with all output under the ``store`` directory."""

    spark: SparkSession
    export_path: str
    store: str
    forest: ForestSettings = ForestSettings()
    reading: ExportOptions = ExportOptions()
    strict: bool = False

    def run(self, stage: str | None = None, resume: bool = False) -> None:
        """Run all stages in order, or only ``stage``. With ``resume``, skip completed stages."""
        if stage not in (None, *STAGES):
            raise ValueError(
                f"there is no stage {stage!r}; choose one of {', '.join(STAGES)}"
            )
        for name in [stage] if stage else STAGES:
            if not (resume and name in self.finished()):
                self._run_stage(name)
                self._record({*self.finished(), name})

    def finished(self) -> list[str]:
        """Return the stages completed since the last load started."""
        path = self._path(PROGRESS_FILE)
        return (
            files.read_text(self.spark, path).split()
            if files.exists(self.spark, path)
            else []
        )

    def summary(self) -> DataFrame:
        """Return one row of key metrics from the stored output of all stages."""
        report_df = quality_report.read_report(self.spark, self._path(load.REPORT_FILE))
        kpis_df = dashboard.read_tab(self.spark, self._path("dashboard"), "header")[
            dashboard.KPIS
        ]
        genres_df = self._table("questions", question_report.TOP_GENRES)
        metrics_df = self._table("models", model_comparison.METRICS)

        def auc_expr(model_name: str) -> str:
            return f"max(if(model_name = {literal(model_name)}, auc, NULL))"

        model_aggs = to_aliased_columns(
            modelling_rows="coalesce(max(modelling_rows), 0)",
            logistic_auc=auc_expr(model_comparison.LOGISTIC),
            forest_auc=auc_expr(model_comparison.FOREST),
        )
        return combine_single_rows(
            [
                report_df.select("start_rows", "end_rows"),
                kpis_df.selectExpr("genres", "artists", "hit_songs AS hits"),
                genres_df.filter("position = 1").selectExpr("track_genre AS top_genre"),
                metrics_df.agg(*model_aggs),
            ]
        )

    def _run_stage(self, stage: str) -> None:
        tracks_path = self._path(load.TRACKS)
        output_path = self._path(stage)
        match stage:
            case "load":
                export_path = files.require_path(
                    self.spark, self.export_path, "CSV export"
                )
                self._record(set())
                load.load_catalogue(
                    self.spark, export_path, self.store, self.reading, self.strict
                )
            case "questions":
                question_report.answer_questions(self.spark, tracks_path, output_path)
            case "models":
                model_comparison.compare_models(
                    self.spark, tracks_path, output_path, self.forest
                )
            case "dashboard":
                dashboard.refresh_dashboard(self.spark, tracks_path, output_path)

    def _record(self, completed_stages: set[str]) -> None:
        lines = "".join(f"{stage}\n" for stage in STAGES if stage in completed_stages)
        files.write_text(self.spark, self._path(PROGRESS_FILE), lines)

    def _table(self, stage: str, name: str) -> DataFrame:
        return TableSet(self.spark, self._path(stage)).read([name])[name]

    def _path(self, name: str) -> str:
        return files.join(self.store, name)
