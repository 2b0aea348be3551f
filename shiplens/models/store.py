"""Versioned storage for trained models and their quality reports in the target folder."""

import logging
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.ml import Model
from pyspark.sql import SparkSession

from shiplens.operators.frames import create_literal_df
from shiplens.sources.scratch import output_folder
from shiplens.sources.tables import Manifest, MissingTableError, Table

log = logging.getLogger(__name__)


class ModelStore:
    """Storage for a model and its tables, under ``models/NAME`` in ``target``.

    Models are published atomically like tables, so scoring never loads a partially written one.
    """

    def __init__(self, spark: SparkSession, target: str | None, name: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = f"{output_folder(spark, target)}/models/{name}"
        self._versions = self.table("model")

    def table(self, name: str) -> Table:
        """Return the named table in the model's folder."""
        return Table(self.spark, self.folder, name)

    def has_model(self) -> bool:
        """Return whether a model has been saved."""
        return self._versions.exists()

    def save(self, model: Model, **metadata: Any) -> None:
        """Publish a fitted MLlib model with the metadata needed for scoring."""
        folder = f"data/{uuid.uuid4().hex}"
        model.save(f"{self._versions.path}/{folder}")
        self._versions.publish(Manifest(parts={"model": folder}), **metadata)

    def load(self, model_class: type[Model]) -> tuple[Model, dict[str, Any]]:
        """Load the latest saved model and its metadata."""
        manifest = self._versions.manifest()
        if not manifest.parts:
            raise MissingTableError(f"No model has been trained at {self.folder}")
        return (
            model_class.load(f"{self._versions.path}/{manifest.parts['model']}"),
            manifest.facts,
        )

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log the evaluation metrics and overwrite the ``quality`` table with them."""
        log.info("Quality of %s: %s", self.name, dict(metrics))
        self.table("quality").replace(
            create_literal_df(
                self.spark, metrics.items(), "measure string, value double"
            )
        )
