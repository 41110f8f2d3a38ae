"""Pipeline step execution with retries and checkpointing, so reruns skip completed steps."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep

from pyspark.sql import SparkSession

from shoplake.sources import storage

log = logging.getLogger(__name__)

# Retry a failed step once, after two minutes.
RETRIES = 1
RETRY_DELAY_SECONDS = 120.0


@dataclass(frozen=True)
class StepTracker:
    """Tracks a run's progress with one JSON marker file per completed step in `folder`."""

    spark: SparkSession
    folder: str
    retry_delay_seconds: float = RETRY_DELAY_SECONDS
    retries: int = RETRIES

    def outcome(self, step_name: str) -> dict | None:
        """Return the step's saved result, or None if it has not completed."""
        return storage.read_json(self.spark, self._marker(step_name))

    def run(self, step_name: str, action: Callable[[], dict]) -> dict:
        """Return the step's saved result if there is one; otherwise run it and save the result."""
        result = self.outcome(step_name)
        if result is None:
            result = self._attempt(step_name, action)
            storage.write_text(
                self.spark, self._marker(step_name), json.dumps(result), overwrite=True
            )
        return result

    def _marker(self, step_name: str) -> str:
        return storage.join_path(self.folder, f"{step_name}.json")

    def _attempt(self, step_name: str, action: Callable[[], dict]) -> dict:
        for _ in range(self.retries):
            try:
                return action()
            except Exception:
                log.exception(
                    "%s failed; retrying in %s seconds.",
                    step_name,
                    self.retry_delay_seconds,
                )
                sleep(self.retry_delay_seconds)
        return action()
