"""Upsert of a quarterly release of new, late-arriving and restated quotes into the quote table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct

from feescope.operators.joins import join_lookup
from feescope.operators.ordering import get_max_row_per_key
from feescope.schema import select_required
from feescope.workspace import materialize, materialize_with_size


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each quote. A null ``update_id`` marks the original version."""
    return get_max_row_per_key(updates, ["quote_id"], struct("update_id"))


class Release:
    """The latest update per quote in a release. Only the ids are joined to the much larger quote table.

    ``applied`` holds the ``outcomes`` of earlier releases. An update is applied only if it is newer than
    the last one applied to that quote, so merging releases is idempotent and order-independent.
    """

    def __init__(self, updates: DataFrame, applied: DataFrame | None = None):
        versions = get_latest_versions(updates)
        if applied is not None:
            applied_ids = applied.select(
                "quote_id", col("update_id").alias("_applied_id")
            )
            is_newer = isnull("_applied_id") | (col("update_id") > col("_applied_id"))
            versions = (
                versions.join(applied_ids, "quote_id", "left")
                .filter(is_newer)
                .select(*updates.columns)
            )
        self.versions = materialize(versions)
        self._ids = materialize_with_size(self.versions.select("quote_id"))

    def restated(self, quotes: DataFrame) -> DataFrame:
        """Return the rows of ``quotes`` that this release replaces."""
        return join_lookup(quotes, self._ids, ["quote_id"], "left_semi", spread_by=None)

    def apply_to(self, quotes: DataFrame) -> DataFrame:
        """Upsert this release into ``quotes``, replacing matched rows in full. Idempotent."""
        unchanged = join_lookup(
            quotes, self._ids, ["quote_id"], "left_anti", spread_by=None
        )
        return unchanged.unionByName(
            select_required(self.versions, quotes.columns, "quote_updates")
        )

    def outcomes(self, quotes: DataFrame) -> DataFrame:
        """Return each upserted quote's latest ``update_id`` and whether it is replaced or inserted."""
        matched_ids = self.restated(quotes.select("quote_id"))
        return (
            self.versions.select("quote_id", "update_id")
            .join(
                matched_ids.withColumn("outcome", lit("replaced")), "quote_id", "left"
            )
            .fillna({"outcome": "inserted"})
        )


def combine_outcomes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Keep each quote's latest update and first outcome, so a restated insert stays ``inserted``."""
    by_quote = earlier.unionByName(later).groupBy("quote_id")
    return by_quote.agg(
        F.max("update_id").alias("update_id"),
        min_by("outcome", "update_id").alias("outcome"),
    )


def with_outcomes(merged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the upsert outcome to each merged quote, defaulting to ``kept``."""
    return merged.join(outcomes, "quote_id", "left").fillna({"outcome": "kept"})
