"""Jobs that ingest, validate and prepare quotes."""

from pyspark.sql import DataFrame, SparkSession

from feescope.operators import ingest, preparation, profiling
from feescope.operators.release import Release, combine_outcomes, with_outcomes
from feescope.plans import inputs
from feescope.plans.options import DEFAULTS, Options
from feescope.sources.parts import Parts, partition_table
from feescope.sources.sheets import read_sheet, read_sheet_with_rejects
from feescope.sources.snapshots import SnapshotStore, Tables
from feescope.sources.tables import read_table, write_table

# Enough for one partition per valid period, while capping the partition count if many are malformed.
_PERIOD_PARTS = 4096


def import_quote_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Turn a price sheet saved as ``quote_sheet.csv`` into ``quotes``; a broken record is an error."""
    quotes_df = read_sheet(spark, f"{data_dir}/quote_sheet.csv")
    return write_table(
        quotes_df, inputs.resolve_output_folder(spark, output_dir), "quotes"
    )


def salvage_quote_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the sound records of ``quote_sheet.csv``, setting the others aside in ``refused_records``."""
    folder = inputs.resolve_output_folder(spark, output_dir)
    quotes_df, rejected_df = read_sheet_with_rejects(
        spark, f"{data_dir}/quote_sheet.csv"
    )
    write_table(rejected_df, folder, "refused_records")
    return write_table(quotes_df, folder, "quotes")


def ingest_quote_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into ``accepted_quotes`` and quarantine rejected lines in ``refused_lines``."""
    folder = inputs.resolve_output_folder(spark, output_dir)
    validated_df = ingest.validate_lines(read_table(spark, data_dir, "export_lines"))
    write_table(ingest.refused_lines(validated_df), folder, "refused_lines")
    return write_table(ingest.accepted_quotes(validated_df), folder, "accepted_quotes")


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file can be loaded and how many of its records are malformed."""
    return ingest.audit_files(
        ingest.validate_lines(read_table(spark, data_dir, "export_lines"))
    )


def drop_empty_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quotes to ``filled_quotes`` without all-null columns, and report column completeness."""
    pruned_df, completeness_df = profiling.drop_empty_columns(
        inputs.quotes(spark, data_dir)
    )
    if pruned_df.columns:
        write_table(
            pruned_df, inputs.resolve_output_folder(spark, output_dir), "filled_quotes"
        )
    return completeness_df


def merge_quarterly_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``quote_updates`` into the stored quotes, and return each quote with its merge outcome.

    The first run stores the input quotes partitioned by period. Later runs rewrite only the partitions
    for the old and new periods of updated quotes. Outcomes are relative to the quotes before any release.
    """
    store = SnapshotStore(
        spark, f"{inputs.resolve_output_folder(spark, output_dir)}/quotes"
    )
    updates_df = read_table(spark, data_dir, "quote_updates")
    snapshot_dir = store.latest()
    if snapshot_dir and (
        prior_outcomes := Parts.stored(spark, snapshot_dir, "outcomes")
    ):
        tables = _merge_incremental(
            Parts.stored(spark, snapshot_dir, "quotes"), prior_outcomes, updates_df
        )
    else:
        quotes_df = inputs.quotes(spark, snapshot_dir or data_dir)
        release = Release(updates_df)
        tables = {
            "quotes": partition_table(
                release.apply_to(quotes_df), ["period"], _PERIOD_PARTS
            ),
            "outcomes": partition_table(release.outcomes(quotes_df), ["quote_id"]),
        }
    published = store.publish(tables)
    return with_outcomes(published["quotes"], published["outcomes"]).drop(
        "empty_note", "received_at"
    )


def _merge_incremental(quotes: Parts, outcomes: Parts, updates_df: DataFrame) -> Tables:
    release = Release(
        updates_df, applied=outcomes.read(outcomes.touched_by(updates_df))
    )
    old_periods_df = release.restated(quotes.read()).select("period")
    quote_parts = quotes.touched_by(
        old_periods_df.union(release.versions.select("period"))
    )
    affected_df = quotes.read(quote_parts)
    outcome_parts = outcomes.touched_by(release.versions)
    return {
        "quotes": quotes.replacing(quote_parts, release.apply_to(affected_df)),
        "outcomes": outcomes.replacing(
            outcome_parts,
            combine_outcomes(
                outcomes.read(outcome_parts), release.outcomes(affected_df)
            ),
        ),
    }


def prepare_training_quotes(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Transform raw quotes into model-ready rows with a train/test split (80/20 by default)."""
    return inputs.prepared(spark, data_dir, options)


def rejected_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Quarantine quotes excluded from training in ``rejected_quotes``, with the rejection reason."""
    rejected_df = preparation.rejected_quotes(
        inputs.quotes(spark, data_dir), options.min_quotes
    )
    return write_table(
        rejected_df, inputs.resolve_output_folder(spark, output_dir), "rejected_quotes"
    )


def stage_counts(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Count the quotes and corridors remaining after each preparation stage."""
    quotes_df = inputs.quotes(spark, data_dir)
    return preparation.stage_counts(
        quotes_df, options.min_quotes, options.held_out_pct, options.seed
    )


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean and exact median of the valid costs."""
    return preparation.target_summary(inputs.quotes(spark, data_dir))


def corridor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each corridor's quotes with a valid cost, which determines its eligibility for training."""
    return preparation.corridor_volume(
        preparation.clean_target(inputs.quotes(spark, data_dir))
    )


def drop_low_volume_corridors(
    spark: SparkSession, data_dir: str, *, options: Options = DEFAULTS
) -> DataFrame:
    """Filter to valid-cost quotes in corridors with at least ``min_quotes`` of them, keeping all columns."""
    clean_df = preparation.clean_target(inputs.quotes(spark, data_dir))
    return preparation.drop_low_volume_corridors(clean_df, options.min_quotes)


def corridor_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each corridor by the first non-null value of each column."""
    return profiling.corridor_first_values(inputs.quotes(spark, data_dir))


def conflicting_service_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with conflicting attributes within the same quarter."""
    return profiling.conflicting_service_quotes(inputs.quotes(spark, data_dir))
