"""Migration from a legacy lake written by another program, by publishing it in place or copying it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.jobs.publish import PublishResult, publish_rows
from stocktide.jobs.upload import require_equal_totals, require_new
from stocktide.operators.joins import anti_join
from stocktide.operators.totals import compute_partition_totals
from stocktide.period import Period
from stocktide.schemas import LAKE_PARTITION_COLUMNS, QUANTITIES
from stocktide.scratch import materialize
from stocktide.sources.audit import AuditTrail
from stocktide.sources.central import CentralTable
from stocktide.sources.folders import generate_unique_name
from stocktide.sources.foreign_lake import ForeignLake
from stocktide.sources.lake import Lake

MIGRATION = "take-over"
MIGRATION_TOTALS = "take_over_totals"
MEASURES = ("total_rec", "id_sum", *QUANTITIES, "closing_value")


def publish_in_place(
    legacy_lake: ForeignLake,
    central: CentralTable,
    audit: AuditTrail,
    current_lake: Lake | None = None,
    period: Period | None = None,
    mode: str = "append",
) -> PublishResult:
    """Publish the legacy lake, optionally combined with the current lake, without copying or modifying it.

    If a date and warehouse partition exists in both, only the current lake's is used. Otherwise behaves like `publish`.
    """
    df = legacy_lake.read(period)
    if current_lake is not None:
        current_df = current_lake.read(period)
        current_partitions_df = materialize(
            current_df.select(*LAKE_PARTITION_COLUMNS).distinct()
        )
        df = anti_join(df, current_partitions_df, LAKE_PARTITION_COLUMNS).unionByName(
            current_df
        )
    return publish_rows(df, central, audit, period, mode)


def migrate_lake(legacy_lake: ForeignLake, target_lake: Lake) -> DataFrame:
    """Copy every row of the legacy lake to a new lake and return both sets of control totals, labelled by `lake`.

    No rows are rejected, merged or given new ids. The copy is committed only if its totals match the legacy lake's,
    and the new lake is then read back and reconciled again. A rerun only performs the reconciliation.
    """
    run_name = generate_unique_name(MIGRATION)
    legacy_df = legacy_lake.read()
    expected_df = materialize(compute_partition_totals(legacy_df, MEASURES))
    target_lake.open_for_writing()
    with target_lake.audit.run(run_name):
        if not target_lake.has_load(MIGRATION):
            require_new(target_lake)
            with target_lake.load(MIGRATION) as load:
                load.write(legacy_df)
                require_equal_totals(
                    expected_df, compute_partition_totals(load.read(), MEASURES)
                )
        actual_df = materialize(compute_partition_totals(target_lake.read(), MEASURES))
        totals_df = expected_df.withColumn("lake", F.lit("old")).unionByName(
            actual_df.withColumn("lake", F.lit("new"))
        )
        report_df = target_lake.audit.keep(MIGRATION_TOTALS, run_name, totals_df)
        require_equal_totals(expected_df, actual_df)
    return report_df
