"""File-based model registry and run log, stored under one root folder.

    runs/*.json                 run parameters and metrics, one JSON line each
    artifacts/<run_id>/         the run's saved model
    models/<name>/<version>     pointer file containing the version's run ID
    serving/<name>/<number>     pointer file containing a version; the latest file takes effect

Pointer files are written last and never overwritten, so a failed run has no visible effect.
Concurrent runs get distinct version numbers, provided file creation is atomic.
"""

import json
import uuid
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.ml.model import ChurnModel
from shoplake.sources import storage
from shoplake.sources.literals import literal_df

# Names used to track churn training runs.
MODEL_NAME = "CustomerChurnModel"
EXPERIMENT = "customers_churn"
RUN_NAME = "logreg_customers_churn"

_LOG_SCHEMA = (
    "entry_name string, model_name string, experiment string, run_name string, run_id string, "
    "entry_kind string, text_value string, metric_value double, logged_at timestamp"
)


@dataclass(frozen=True)
class ModelRegistry:
    """Manages the versions of one named model under `root`, which other models may share."""

    spark: SparkSession
    root: str
    model_name: str = MODEL_NAME
    experiment: str = EXPERIMENT

    @classmethod
    def from_session(cls, spark: SparkSession, root: str) -> "ModelRegistry":
        """With the names in `spark.shoplake.model.name` and `spark.shoplake.model.experiment`."""
        name = spark.conf.get("spark.shoplake.model.name", MODEL_NAME)
        return cls(
            spark,
            root,
            name,
            spark.conf.get("spark.shoplake.model.experiment", EXPERIMENT),
        )

    def register(
        self,
        model: ChurnModel,
        params: Mapping[str, str],
        metrics: Mapping[str, float | None],
        as_candidate: bool = False,
    ) -> int:
        """Save the model, log its run and return its version. Promote it unless `as_candidate`."""
        run_id = uuid.uuid4().hex
        model.save(self.spark, self._path("artifacts", run_id))
        self._log(run_id, params, metrics)
        version = self._append("models", run_id)
        if not as_candidate:
            self.serve(version)
        return version

    def log_metrics(self, version: int, metrics: Mapping[str, float | None]) -> None:
        """Log additional metrics to a version's run."""
        self._log(self._run_id(version), {}, metrics)

    def versions(self) -> list[int]:
        """Return the registered version numbers in ascending order."""
        return self._numbers("models")

    def serve(self, version: int) -> None:
        """Set the serving version."""
        self._require(version)
        self._append("serving", str(version))

    def serving_version(self) -> int:
        """Return the version used for scoring by default."""
        if not (sequence_numbers := self._numbers("serving")):
            raise LookupError(
                f"{self.root} has no serving version of {self.model_name}."
            )
        return int(self._read("serving", sequence_numbers[-1]))

    def load(self, version: int | None = None) -> ChurnModel:
        """Load the given model version, defaulting to the serving version."""
        version = self.serving_version() if version is None else version
        self._require(version)
        return ChurnModel.load(
            self.spark, self._path("artifacts", self._run_id(version))
        )

    def run_log(self) -> DataFrame:
        """Return every version's parameters and metrics, with `model_version` and `is_latest`."""
        versions = self.versions()
        runs = [
            {
                "model_version": v,
                "run_id": self._run_id(v),
                "is_latest": v == versions[-1],
            }
            for v in versions
        ]
        schema = "model_version int, run_id string, is_latest boolean"
        entries_df = self.spark.read.json(self._path("runs"), _LOG_SCHEMA)
        registered_df = entries_df.join(literal_df(self.spark, runs, schema), "run_id")
        return registered_df.select("model_version", *entries_df.columns, "is_latest")

    def _log(self, run_id: str, params: Mapping, metrics: Mapping) -> None:
        run_metadata = {
            "model_name": self.model_name,
            "experiment": self.experiment,
            "run_name": RUN_NAME,
            "run_id": run_id,
            "logged_at": datetime.now(UTC).isoformat(),
        }
        entries = [
            {
                **run_metadata,
                "entry_kind": "param",
                "entry_name": name,
                "text_value": value,
            }
            for name, value in params.items()
        ] + [
            {
                **run_metadata,
                "entry_kind": "metric",
                "entry_name": name,
                "metric_value": value,
            }
            for name, value in metrics.items()
        ]
        lines = "".join(f"{json.dumps(entry)}\n" for entry in entries)
        storage.write_text(
            self.spark, self._path("runs", f"{uuid.uuid4().hex}.json"), lines
        )

    def _require(self, version: int) -> None:
        if version not in self.versions():
            raise LookupError(
                f"{self.root} has no version {version} of {self.model_name}."
            )

    def _run_id(self, version: int) -> str:
        return self._read("models", version)

    def _numbers(self, subdir: str) -> list[int]:
        sizes = storage.file_sizes(self.spark, self._path(subdir, self.model_name))
        return sorted(
            int(name) for name, size in sizes.items() if name.isdecimal() and size > 0
        )

    def _read(self, subdir: str, number: int) -> str:
        return storage.read_text(
            self.spark, self._path(subdir, self.model_name, str(number))
        )

    def _append(self, subdir: str, content: str) -> int:
        """Write a pointer file with the next available sequence number and return that number."""
        number = max(self._numbers(subdir), default=0)
        while True:
            number += 1
            with suppress(FileExistsError):
                path = self._path(subdir, self.model_name, str(number))
                storage.write_text(self.spark, path, content)
                return number

    def _path(self, *parts: str) -> str:
        return storage.join_path(self.root, *parts)


def read_run_log(registry: ModelRegistry) -> DataFrame:
    """List the parameters and metrics of every registered version of the model, newest first."""
    return registry.run_log().orderBy(
        "model_version", "entry_name", ascending=[False, True]
    )


def serve_version(registry: ModelRegistry, version: int) -> int:
    """Set the serving model version, for example to roll back to an earlier one."""
    registry.serve(version)
    return version
