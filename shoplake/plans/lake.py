"""Output paths of a pipeline run and its steps from bronze onwards."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.gold.kpis import customer_kpis, publish_kpis
from shoplake.ml.registry import ModelRegistry
from shoplake.ml.training import train_and_register
from shoplake.quality import validation
from shoplake.schemas import SILVER_SCHEMA
from shoplake.silver.build import silver_rows
from shoplake.sources import storage
from shoplake.sources.storage import join_path
from shoplake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Data lake paths and pipeline steps. Each step returns a small summary dict.

    The first step writes a silver version and later steps are pinned to it, so a run keeps reading
    its own data even if other runs have since written newer versions.
    """

    spark: SparkSession
    silver_path: str
    report_path: str
    gold_path: str
    registry_path: str
    runs_path: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lake":
        """Create a lake with the default directory layout under `root`."""
        return cls(
            spark,
            silver_path=join_path(root, "silver", "customers"),
            report_path=join_path(root, "reports", "customers_validation"),
            gold_path=join_path(root, "gold", "customers_kpis"),
            registry_path=join_path(root, "registry"),
            runs_path=join_path(root, "runs"),
        )

    @property
    def silver(self) -> VersionedTable:
        """The silver table."""
        return VersionedTable(self.spark, self.silver_path)

    @property
    def registry(self) -> ModelRegistry:
        """The churn model registry, using the names configured in the Spark session."""
        return ModelRegistry.from_session(self.spark, self.registry_path)

    def build_silver(self, bronze_df: DataFrame) -> dict:
        """Write silver as a new `silver_version`, so that a retry produces the same rows."""
        version = self.silver.write(silver_rows(bronze_df, last_line_wins=True))
        row_count = self.silver.read(SILVER_SCHEMA, version).count()
        return {"silver_version": version, "silver_rows": row_count}

    def validate_silver(self, version: int) -> dict:
        """Write the data quality report. `failed_rules` is None if the quality gate passes."""
        report = validation.validate(
            self.silver.read(version=version), self.report_path
        ).collect()
        return {
            "rules": len(report),
            "skipped_rules": sum(rule.status == "skipped" for rule in report),
            "failed_rules": validation.format_failed_rules(
                validation.log_findings(report)
            )
            or None,
        }

    def publish_gold(self, version: int) -> dict:
        """Compute the gold KPIs, and publish them unless KPIs from newer silver supersede them."""
        silver_df = self.silver.read(SILVER_SCHEMA, version)
        is_latest = self._take_turn("gold", version)
        kpis_df = (
            publish_kpis(silver_df, self.gold_path)
            if is_latest
            else customer_kpis(silver_df)
        )
        return kpis_df.first().asDict()

    def train_model(self, version: int) -> dict:
        """Train and register a model, and serve it unless one from newer silver supersedes it."""
        silver_df = self.silver.read(version=version)
        is_latest = self._take_turn("model", version)
        return asdict(
            train_and_register(silver_df, self.registry, as_candidate=not is_latest)
        )

    def _take_turn(self, artifact: str, version: int) -> bool:
        """Record the artifact's source silver version and return whether it is the latest used."""
        marker_dir = join_path(self.runs_path, "sources", artifact)
        storage.write_text(
            self.spark, join_path(marker_dir, str(version)), "", overwrite=True
        )
        recorded_versions = filter(
            str.isdecimal, storage.list_names(self.spark, marker_dir)
        )
        latest_version = max(map(int, recorded_versions))
        if latest_version > version:
            log.warning(
                "The %s of silver version %s stays in use.", artifact, latest_version
            )
        return latest_version == version
