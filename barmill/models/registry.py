"""A registry of trained models and their metrics, stored as JSON files::

<root>/<model>/00000003.json            a version of the model
<root>/<model>/metrics/00000003.json    evaluation metrics for that version
"""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from barmill.sources.files import VersionLog, read_text, write_text


@dataclass(frozen=True)
class ModelRegistry:
    """Stores models by name and version number. Registering never modifies an existing version."""

    spark: SparkSession
    root: str

    def register(self, name: str, model: dict) -> int:
        """Store a model as a new version, and return the version number."""
        version = self.latest(name) + 1
        self._log(name).add(version, model)
        return version

    def latest(self, name: str) -> int:
        """Return the latest version number of a model, or 0 if there is none."""
        return self._log(name).latest()

    def load(self, name: str, version: int | None = None) -> dict:
        """Load a model version, defaulting to the latest."""
        version = version or self.latest(name)
        if not version:
            raise FileNotFoundError(f"no model {name!r} is registered in {self.root}")
        return self._log(name).read(version)

    def log_metrics(self, name: str, version: int, metrics: dict) -> None:
        """Store the metrics for a model version."""
        write_text(
            self.spark, self._metrics_path(name, version), json.dumps(metrics, indent=1)
        )

    def metrics(self, name: str, version: int | None = None) -> dict:
        """Load the metrics for a model version, defaulting to the latest."""
        return json.loads(
            read_text(
                self.spark, self._metrics_path(name, version or self.latest(name))
            )
        )

    def _log(self, name: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.root}/{name}")

    def _metrics_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/metrics/{version:08d}.json"
