"""Directory layout of job outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from rentfold.runtime import new_run_folder
from rentfold.sources.extracts import Source
from rentfold.sources.files import join_path


@dataclass(frozen=True)
class Layout:
    """Dataset paths under one output directory. Reruns overwrite these datasets and leave other files untouched."""

    root: str
    staging_format: str = "parquet"

    @classmethod
    def for_job(cls, spark: SparkSession, job_name: str, out_dir: str | None) -> Layout:
        """Return a layout rooted at `out_dir`, defaulting to a new directory unique to this run."""
        return cls(out_dir or new_run_folder(spark, job_name))

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def staging(self, source: Source) -> str:
        return self.path("staging", source.name)

    def quarantine(self, source: Source) -> str:
        return self.path("quarantine", source.name)

    def export(self, name: str) -> str:
        return self.path("exports", name)

    def model(self, name: str) -> str:
        return self.path("models", name)

    def stream(self, name: str) -> str:
        return self.path("streams", name)

    @property
    def manifest(self) -> str:
        return self.path("manifest")

    @property
    def quality_report(self) -> str:
        return self.path("quality_report.json")

    @property
    def curated(self) -> str:
        return self.path("curated", "property_month_kpis")

    @property
    def occupancy_history(self) -> str:
        return self.path("curated", "occupancy_history")

    @property
    def deliveries(self) -> str:
        return self.path("deliveries")

    @property
    def lake(self) -> str:
        return self.path("lake")

    @property
    def mart(self) -> str:
        return self.path("mart")

    @property
    def findings(self) -> str:
        return self.path("verification", "findings")

    @property
    def verdict(self) -> str:
        return self.path("verification", "verdict.json")

    @property
    def lake_comparison(self) -> str:
        return self.path("verification", "lake_comparison")

    @property
    def lake_verdict(self) -> str:
        return self.path("verification", "lake_verdict.json")

    @property
    def database(self) -> Layout:
        """The layout for reporting database verification output, kept separate from the mart's."""
        return Layout(self.path("database"))

    @property
    def unsynced_facts(self) -> str:
        return self.path("unsynced_facts")

    @property
    def runs(self) -> str:
        return self.path("runs")
