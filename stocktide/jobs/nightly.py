"""The end-to-end nightly pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stocktide.jobs.gather import gather
from stocktide.jobs.publish import publish
from stocktide.jobs.upload import Upload, upload
from stocktide.operators.central import count_records_per_date
from stocktide.period import Period
from stocktide.sources.audit import build_outcome_metadata
from stocktide.sources.central import CentralTable
from stocktide.sources.folders import generate_unique_name
from stocktide.sources.lake import Lake
from stocktide.sources.ledger import LedgerSource
from stocktide.sources.sites import Sites


@dataclass(frozen=True)
class NightlyResult:
    """The run's upload, with a site report for multi-site runs, and a per-date summary of the central table."""

    upload: Upload
    listing: DataFrame


def run_nightly(
    source: LedgerSource | Sites,
    period: Period,
    lake: Lake,
    central: CentralTable,
    mode: str = "append",
) -> NightlyResult:
    """Create missing targets, upload a period from one ledger or multiple sites, publish it, and summarize the result.

    A failed stage aborts the run and is recorded in the lake's audit trail. A failed site does not abort the run:
    its previously uploaded rows are published, but the run is recorded as failed. In `replace` mode the pipeline
    is safe to rerun at any time.
    """
    upload_fn = gather if isinstance(source, Sites) else upload
    with lake.audit.run(generate_unique_name("nightly")) as run_metadata:
        run_metadata["stage"] = "setup"
        lake.create()
        central.create()
        run_metadata["stage"] = "upload"
        upload_result = upload_fn(source, period, lake, mode=mode)
        run_metadata.update(
            build_outcome_metadata(upload_result.failed_sites),
            upload=upload_result.name,
            stage="publish",
        )
        run_metadata["publication"] = publish(lake, central, period, mode).name
    return NightlyResult(
        upload_result,
        count_records_per_date(
            central.read(), "total_rec", "closing_stock", "closing_value"
        ),
    )
