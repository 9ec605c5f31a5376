"""Append-only, versioned forecast store. Each version is written atomically.

Each version has its own partition, so the table's partition list serves as the catalog. A partition name consists
of a hash of the model name, the version and the source batch ID, if any. Hashing keeps the directory name safe
regardless of the model name's case, length or characters.
"""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.operators.batches import (
    VALIDATION_CHECKS,
    assign_versions,
    count_validation_errors,
    parse_batch_rows,
    validate_batches,
)
from kilocast.operators.versions import FIRST_VERSION, VERSION_KEY
from kilocast.schemas import (
    BIGINT,
    HOUR_KEY,
    PREDICTIONS_SCHEMA,
    STORED_PREDICTIONS_SCHEMA,
    STRING,
    build_schema,
)
from kilocast.sources.folder import Folder
from kilocast.sources.literal import create_local_df
from kilocast.sources.scratch import materialize
from kilocast.sources.table import Table

log = logging.getLogger(__name__)

_CATALOG_SCHEMA = build_schema(name_digest=STRING, model_ver=BIGINT, batch_id=BIGINT)


class InvalidForecastsError(ValueError):
    """Raised when forecasts violate the store's constraints. No rows are written."""


@dataclass(frozen=True)
class AppendResult:
    """Result of an append. ``model_ver`` is None for empty input, which does not consume a version number."""

    model_name: str
    model_ver: int | None
    n_inserted: int


class _CatalogEntry(NamedTuple):
    name_digest: str
    model_ver: int
    batch_id: int | None
    partition: str


def _hash_model_name(model_name: str) -> str:
    return hashlib.sha224(model_name.encode()).hexdigest()


class PredictionStore:
    """Forecasts keyed by model, version, meter and hour, with no nulls or duplicate keys.

    Only one writer is supported at a time, so threads that share a store must hold ``writer_lock`` while writing.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.writer_lock = Lock()
        partition_expr = F.concat_ws(
            "_", F.sha2("model_name", 224), "model_ver", "batch_id"
        )
        self.table = Table(
            folder,
            STORED_PREDICTIONS_SCHEMA,
            partition=partition_expr,
            optional=["batch_id"],
            max_commits=None,
        )

    def reset(
        self, predictions_df: DataFrame | None = None, label: str | None = None
    ) -> None:
        """Overwrite the store with ``predictions_df``, or truncate it if none is given."""
        self.table.replace(
            (
                create_local_df(self.spark, [], PREDICTIONS_SCHEMA)
                if predictions_df is None
                else predictions_df
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Read all versions of all models."""
        return self._read(self._catalogue())

    def read_latest(self) -> DataFrame:
        """Read the latest version of each model, pruning all other partitions."""
        sorted_entries = sorted(self._catalogue(), key=lambda entry: entry.model_ver)
        return self._read(
            list({entry.name_digest: entry for entry in sorted_entries}.values())
        )

    def read_versions(self, append_results: Sequence[AppendResult]) -> DataFrame:
        """Read the versions written by the given appends, pruning all other partitions."""
        version_keys = {
            (_hash_model_name(result.model_name), result.model_ver)
            for result in append_results
        }
        return self._read(
            [
                entry
                for entry in self._catalogue()
                if (entry.name_digest, entry.model_ver) in version_keys
            ]
        )

    def next_version(self, model_name: str) -> int:
        """Return the model's latest version plus 1, or 0 for a new model. Only metadata is read."""
        digest = _hash_model_name(model_name)
        candidate_versions = (
            entry.model_ver + 1
            for entry in self._catalogue()
            if entry.name_digest == digest
        )
        return max(candidate_versions, default=FIRST_VERSION)

    def receipt_under(self, label: str | None, model_name: str) -> AppendResult | None:
        """Return the result of the append committed with ``label``, with ``n_inserted=0``, or None if there is none."""
        if not self.table.has_commit(label):
            return None
        return AppendResult(
            model_name,
            next((entry.model_ver for entry in self._catalogue(label)), None),
            0,
        )

    def append(
        self, forecasts_df: DataFrame, model_name: str, label: str | None = None
    ) -> AppendResult:
        """Append ``meter_id``, ``hour_ts`` and ``pred_value`` rows as the model's next version.

        The input is evaluated twice, to validate and to write, so materialize it if it is expensive to compute.
        ``label`` is an idempotency key: nothing is written if an append with that label is already committed.
        """
        if existing_result := self.receipt_under(label, model_name):
            return existing_result
        if model_name is None:
            raise InvalidForecastsError("no model name")
        counts = count_validation_errors(forecasts_df).first()
        version = self.next_version(model_name)
        errors = [
            f"{message}: {counts[name]}"
            for name, message in VALIDATION_CHECKS.items()
            if counts[name]
        ]
        if errors:
            raise InvalidForecastsError(f"{model_name!r} has " + "; ".join(errors))
        if not counts["n_rows"]:
            return AppendResult(model_name, None, 0)
        version_cols = {"model_name": F.lit(model_name), "model_ver": F.lit(version)}
        self.table.append(
            forecasts_df.select(*HOUR_KEY, "pred_value").withColumns(version_cols),
            label,
        )
        log.info(
            "Stored %d forecasts of %r as version %d",
            counts["n_rows"],
            model_name,
            version,
        )
        return AppendResult(model_name, version, counts["n_rows"])

    def append_batches(
        self, batches_df: DataFrame, batch_rows_df: DataFrame
    ) -> DataFrame:
        """Append all batches that pass validation in a single commit, skipping those already stored.

        Returns one row per batch with its validation error counts, ``verdict``, ``reason``, ``model_ver`` and the
        number of rows inserted by this call.
        """
        model_names_df = batches_df.select(
            "model_name", F.sha2("model_name", 224).alias("name_digest")
        ).distinct()
        catalog_df = create_local_df(
            self.spark, self._catalogue(), _CATALOG_SCHEMA
        ).join(model_names_df, "name_digest", "left")
        results_df = materialize(
            assign_versions(validate_batches(batches_df, batch_rows_df), catalog_df)
        )
        new_batches_df = results_df.filter("is_new").select("batch_id", *VERSION_KEY)
        self.table.append(
            parse_batch_rows(batch_rows_df).join(new_batches_df, "batch_id")
        )
        n_inserted = F.when(F.col("is_new"), F.col("n_rows")).otherwise(0)
        return results_df.withColumn("n_inserted", n_inserted).drop("is_new")

    def _catalogue(self, label: str | None = None) -> list[_CatalogEntry]:
        entries = []
        for partition in self.table.partitions(label):
            digest, version, *batch_ids = partition.split("_")
            entries.append(
                _CatalogEntry(
                    digest,
                    int(version),
                    int(batch_ids[0]) if batch_ids else None,
                    partition,
                )
            )
        return entries

    def _read(self, entries: Sequence[_CatalogEntry]) -> DataFrame:
        return self.table.read([entry.partition for entry in entries]).select(
            *PREDICTIONS_SCHEMA.names
        )
