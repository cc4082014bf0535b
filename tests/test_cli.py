"""End-to-end tests that run every command through the CLI entry point."""

import json
from itertools import product

import pytest

from stocktide.cli.main import main
from stocktide.plans.inputs import restore_foreign_lake
from stocktide.schemas import CHANGES, VISITS
from stocktide.sources.exports import export_path
from tests.support import (
    JUNE,
    make_change_row,
    make_df,
    make_parquet_ledger,
    report,
    values,
    write_exports,
)


@pytest.fixture
def command(spark, capsys):
    def run_command(name, /, **options):
        argv = [name]
        for option, value in options.items():
            argv += [
                f"--{option.replace('_', '-')}",
                *map(str, value if isinstance(value, list) else [value]),
            ]
        assert main(argv, spark) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def lists(tmp_path):
    items = [report(0, item=f"Item {i}", price="2.50") for i in range(10)]
    sites = [{"warehouse_id": name, "is_online": True} for name in ("North", "South")]
    export_dir = write_exports(
        tmp_path / "lists", item_master=items, warehouse_sites=sites
    )
    return {
        "price_list": export_path(export_dir, "item_master"),
        "sites": export_path(export_dir, "warehouse_sites"),
    }


def write_stock_file(output_dir, *warehouses):
    """Write a TSV file with a header and one row per day, warehouse and item, covering three days and ten items."""
    keys = product((1, 2, 3), warehouses, range(10))
    lines = [
        f"2021-06-0{day}\t{warehouse}\tItem {item}\t9\t2\t{item}\t2.50"
        for day, warehouse, item in keys
    ]
    path = output_dir / f"{'-'.join(warehouses)}.tsv"
    path.write_text("\n".join(["a header", *lines]))
    return path


def test_batch_jobs_run_end_to_end_on_file_based_ledger(
    spark, tmp_path, command, lake, lists
):
    ledger_path = tmp_path / "ledger"
    changes_path = tmp_path / "changes"
    tsv_path = tmp_path / "count.tsv"
    upload_options = {"source": ledger_path, "lake": lake.folder}
    tsv_path.write_text("2021-05-01\tNorth\tItem 1\t5\t0\t0\t1\n")
    make_df(
        spark, [make_change_row(1, "insert", report(2**50, "06-02"))], CHANGES
    ).write.parquet(str(changes_path))
    assert "loaded" in command("load-files", files=tsv_path, ledger=ledger_path)
    command("backfill", **upload_options)
    assert "Bolt" in command(
        "refresh", opening=ledger_path, changes=changes_path, state=tmp_path / "summary"
    )
    command("apply-changes", changes=changes_path, ledger_table=ledger_path)
    assert "unknown_item" in command(
        "validate", source=ledger_path, folder=tmp_path / "checked", **lists
    )
    command("upload-new", **upload_options)
    command("upload", **upload_options, period="2021-06-02", name="again")
    assert "rows_before=3" in command("compact", lake=lake.folder)
    assert "_retired/compaction-" in command(
        "leftovers", lake=lake.folder, table=ledger_path
    )
    assert "2021-05-01" in command(
        "archive", lake=lake.folder, archive=tmp_path / "archive", before="2021-06-01"
    )
    assert "2021-06-02|1 " in command(
        "nightly",
        **upload_options,
        central=tmp_path / "central",
        period=JUNE,
        mode="replace",
    )
    assert command("recover", lake=lake.folder) == ""
    count_sql = "SELECT count(*) + :more FROM lake"
    assert "|11 " in command(
        "sql", lake=lake.folder, text=count_sql, parameters='{"more": 10}'
    )


def test_catch_up_fixes_discrepancies_reported_by_checks(
    spark, tmp_path, command, lake
):
    lake.append(make_df(spark, [report(1)]))
    source_path = make_parquet_ledger(spark, tmp_path, [report(1), report(2)]).path
    central_path = tmp_path / "central"
    command("setup", central=central_path)
    assert "missing" in command(
        "check-lake", lake=lake.folder, source=source_path, warehouses="North"
    )
    assert "unpublished" in command(
        "check-central", lake=lake.folder, central=central_path
    )
    command(
        "catch-up",
        source=source_path,
        lake=lake.folder,
        central=central_path,
        open_from=JUNE.first,
    )
    assert "Bolt" in command("read", table=central_path)
    assert "missing" not in command("check-lake", lake=lake.folder, source=source_path)
    assert "Bolt" not in command(
        "check-central", lake=lake.folder, central=central_path
    )


def test_missing_path_or_unbounded_replace_fails_without_side_effects(
    tmp_path, command
):
    missing_path = tmp_path / "nowhere"
    for name, options, expected_error in [
        (
            "publish",
            {
                "lake": missing_path,
                "central": missing_path,
                "period": JUNE,
                "mode": "replace",
            },
            "no lake",
        ),
        (
            "publish",
            {"lake": tmp_path, "central": missing_path, "mode": "replace"},
            "name the --period",
        ),
        ("compact", {"lake": missing_path}, "no lake"),
        (
            "archive",
            {"lake": missing_path, "archive": missing_path, "before": JUNE.first},
            "no lake",
        ),
        ("browse", {"central": missing_path}, "no table"),
        ("deduplicate", {"central": missing_path}, "no table"),
        (
            "apply-changes",
            {"changes": tmp_path, "ledger_table": missing_path},
            "no table",
        ),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            command(name, **options)
    assert list(tmp_path.iterdir()) == []


def test_all_stock_streaming_commands_run(spark, tmp_path, command, lake, lists):
    feed_path = tmp_path / "changes"
    ledger_path = tmp_path / "ledger"
    make_df(spark, [make_change_row(1, "insert", report(1))], CHANGES).write.parquet(
        str(feed_path)
    )
    command("setup", ledger=ledger_path)
    assert "Bolt" in command(
        "stream-upload", feed=feed_path, lake=lake.folder, state=tmp_path / "a"
    )
    assert "Bolt" in command("stream-lake", lake=lake.folder, state=tmp_path / "b")
    assert "Bolt" in command(
        "stream-summary", opening=ledger_path, feed=feed_path, state=tmp_path / "c"
    )
    assert "Bolt" in command(
        "stream-on-hand", sites=lists["sites"], feed=feed_path, state=tmp_path / "d"
    )


def test_legacy_lake_can_be_published_migrated_and_rekeyed(
    spark, tmp_path, command, lake
):
    row = report(None) | {"row_no": 1, "local_id": 4, "stock_date": JUNE.first}
    export_dir = write_exports(tmp_path / "exports", legacy_lake=[row])
    legacy_lake_dir = restore_foreign_lake(spark, export_dir).folder
    assert "published=1" in command(
        "publish-old",
        old_lake=legacy_lake_dir,
        central=tmp_path / "c",
        audit=tmp_path / "a",
    )
    assert "|new " in command("take-over", old_lake=legacy_lake_dir, lake=lake.folder)
    local_rows_path = export_path(export_dir, "legacy_lake")
    assert "1 rows" in command(
        "merge-ledgers", local_rows=local_rows_path, central_ledger=tmp_path / "ledger"
    )


def test_uploads_reject_upsert_mode_and_require_one_source_type(
    tmp_path, command, capsys
):
    job_options = {"lake": tmp_path, "central": tmp_path, "period": JUNE}
    with pytest.raises(SystemExit, match="either --source"):
        command("nightly", **job_options)
    with pytest.raises(SystemExit):
        command("nightly", **job_options, source=tmp_path, mode="upsert")
    assert "invalid choice: 'upsert'" in capsys.readouterr().err


def test_gather_uploads_available_sites_and_allows_retrying_failed_sites(
    tmp_path, command, lake, lists
):
    ledger_paths = {site: str(tmp_path / site) for site in ("North", "South")}
    sources_path = tmp_path / "sources.json"
    sources_path.write_text(json.dumps(ledger_paths))
    job_options = {
        "sites": lists["sites"],
        "sources": sources_path,
        "lake": lake.folder,
        "period": JUNE,
    }
    command(
        "load-files",
        files=write_stock_file(tmp_path, "North"),
        ledger=ledger_paths["North"],
    )
    with pytest.raises(SystemExit, match="1 sites failed"):
        command("gather", **job_options)
    assert lake.read().count() == 30
    command(
        "load-files",
        files=write_stock_file(tmp_path, "South"),
        ledger=ledger_paths["South"],
    )
    command("gather", **job_options, warehouses="South")
    assert (
        command(
            "nightly", **job_options, central=tmp_path / "central", mode="replace"
        ).count("|20 ")
        == 3
    )
    assert lake.read().count() == 60


def test_named_queries_can_be_listed_and_their_results_written(
    spark, tmp_path, command, awkward
):
    assert (
        "[warehouse=Ostrevane] [period=2021-06-01..2021-06-03] [ranges=2]"
        in command("queries")
    )
    query_options = {"query": "extract_slice", "data_dir": awkward}
    command(
        "run",
        **query_options,
        parameters='{"warehouse": "007", "period": "2021-04-30"}',
        output=tmp_path / "out",
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert set(values(written_df, "warehouse_id", "stock_date")) == {
        ("007", "2021-04-30")
    }
    with pytest.raises(ValueError, match="takes"):
        command("run", **query_options, parameters='{"day": "2021-04-30"}')
