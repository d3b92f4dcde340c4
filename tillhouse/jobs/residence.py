"""Persisted country history (SCD Type 2) for each customer, updated with late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.operators.joins import skew_safe_semi_join, null_safe_join
from tillhouse.plans import residence
from tillhouse.plans.residence import PERIOD_KEY, PERIOD_SCHEMA, OBSERVATION_SCHEMA
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize, materialize_with_metrics


class CountryHistory:
    """Validity periods and their source observations, retained because a late line can split a period at any observation."""

    def __init__(self, spark: SparkSession, folder: str):
        self._sightings = KeyedTable(
            spark, f"{folder}/sightings", OBSERVATION_SCHEMA, PERIOD_KEY
        )
        self._periods = KeyedTable(
            spark, f"{folder}/periods", PERIOD_SCHEMA, PERIOD_KEY
        )

    def read(self) -> DataFrame:
        """Return the validity periods, excluding tombstones (deleted periods stored with a null country)."""
        return self._periods.read().dropna(subset="country")

    def rebuild(self, lines: DataFrame) -> None:
        observations = self._sightings.replace(
            residence.deduplicate_observations(residence.extract_observations(lines))
        ).rows
        self._periods.replace(_build_periods(observations))

    def revise(self, lines: DataFrame) -> int:
        """Merge in additional valid lines and return the number of periods inserted, updated or deleted.

        Only customers with new or changed observations are recomputed. The observations are written last,
        so a failed update can safely be retried.
        """
        incoming_df = residence.deduplicate_observations(
            residence.extract_observations(lines)
        )
        existing_df = materialize(
            skew_safe_semi_join(self._sightings.read(), incoming_df, ["customer_id"])
        )
        merged_df = materialize(
            residence.deduplicate_observations(existing_df.unionByName(incoming_df))
        )
        changed_df, metrics = materialize_with_metrics(
            _anti_join(merged_df, existing_df), rows=count("*")
        )
        if not metrics["rows"]:
            return 0
        old_periods = materialize(
            skew_safe_semi_join(self.read(), changed_df, ["customer_id"])
        )
        new_periods = materialize(
            _build_periods(
                materialize(skew_safe_semi_join(merged_df, changed_df, ["customer_id"]))
            )
        )
        deleted_keys = _anti_join(
            old_periods.select(*PERIOD_KEY), new_periods.select(*PERIOD_KEY)
        )
        upserted_count = self._periods.upsert(
            _anti_join(new_periods, old_periods).unionByName(
                deleted_keys, allowMissingColumns=True
            )
        )
        self._sightings.upsert(changed_df)
        return upserted_count


def _build_periods(observations: DataFrame) -> DataFrame:
    return residence.build_validity_periods(
        materialize(residence.detect_country_changes(observations))
    )


def _anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return null_safe_join(left_df, right_df, left_df.columns, "left_anti")
