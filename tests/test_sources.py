"""Tests for readers, sinks, the shared directory and the CLI. All file contents are synthetic."""

from types import SimpleNamespace

import pandas as pd
import pytest

from metricloom import cli, session
from metricloom.plans.data_quality import ab_results_csv_ingest, table_profile
from metricloom.sources.delimited import HeaderMismatch, write_delimited
from metricloom.sources.schemas import SCHEMAS
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import literal_table, read_table
from tests.support import (
    INF,
    NAN,
    assert_figures,
    assert_same_rows,
    collect_by_key,
    only,
    records,
    query_pandas,
)

HEADER = "unit_id;experiment;arm;segment;metric_value\n"


def test_ab_results_round_trip_through_delimited_files(spark, tmp_path):
    labels = [
        " a ",
        'say "x";y',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\slash\\",
        "Ж",
        "#note",
        "null",
        '""',
        "\0",
    ]
    numbers = [
        10.5,
        1e-320,
        1.7976931348623157e308,
        -0.1,
        1 / 3,
        0.0,
        1e7,
        1e-4,
        2.0,
        -3.0,
    ]
    valid_rows = [
        (2**63 - 1, label, label, None, number)
        for label, number in zip(labels, numbers)
    ] * 2
    null_like_rows = [(1, "e", "", None, number) for number in (NAN, INF, None)]
    input_df = literal_table(spark, valid_rows + null_like_rows, SCHEMAS["ab_results"])
    write_delimited(input_df, str(tmp_path), "in", separator=";", decimal_comma=True)
    expected_df = literal_table(
        spark, valid_rows + [(1, "e", None, None, None)] * 3, SCHEMAS["ab_results"]
    )
    assert_same_rows(
        ab_results_csv_ingest(spark, str(tmp_path / "in"), output=str(tmp_path)),
        expected_df,
        tolerance=0,
    )


def test_ingest_is_idempotent_per_file_and_appends_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "monday.csv").write_text(
        HEADER + "1;e;a;;10,5\n1;e;a;;10,5\n2;e;a;;broken\n"
    )
    assert (
        ab_results_csv_ingest(
            spark, str(input_dir / "monday.csv"), output=str(tmp_path)
        ).count()
        == 3
    )
    (input_dir / "tuesday.csv").write_text(HEADER + "1;e;a;;10,5\n")
    loaded_df = ab_results_csv_ingest(spark, str(input_dir), output=str(tmp_path))
    assert sorted(row["metric_value"] or 0 for row in records(loaded_df)) == [
        0,
        10.5,
        10.5,
        10.5,
    ]


def test_ingest_fails_on_header_mismatch_in_any_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "z.csv").write_text(
        "unit_id;arm;experiment;segment;metric_value\n1;a;e;;1\n"
    )
    with pytest.raises(HeaderMismatch):
        ab_results_csv_ingest(spark, str(input_dir), output=str(tmp_path))
    (input_dir / "a.csv").write_text(HEADER + "1;e;a;;10,5\n" * 100)
    with pytest.raises(Exception, match="z.csv|are declared"):
        ab_results_csv_ingest(spark, str(input_dir), output=str(tmp_path))
    assert not list((tmp_path / "ab_results").glob("source_file=*"))


def test_unnamed_first_column_is_read_as_row_index(spark, tmp_path):
    (tmp_path / "aa_conversion.csv").write_text(
        ";version;experiment_variant;operating_system;purchase\n7;v1;0;iOS;1\n"
    )
    expected = {
        "row_id": 7,
        "experiment_variant": 0,
        "version": "v1",
        "operating_system": "iOS",
        "purchase": 1,
    }
    assert only(read_table(spark, str(tmp_path), "aa_conversion")) == expected


def test_reads_source_from_catalog_table(spark):
    spark.sql("SELECT 5 AS reg_ts, 'extra' AS note, 1 AS uid").createOrReplaceTempView(
        "players"
    )
    players_df = read_table(spark, {"registrations": "table:players"}, "registrations")
    assert players_df.dtypes == [("uid", "bigint"), ("reg_ts", "bigint")]
    assert only(players_df) == {"uid": 1, "reg_ts": 5}


def test_overwrite_table_never_replaces_unrelated_files(spark, tmp_path):
    overwrite_table(spark.range(5), str(tmp_path), "result")
    assert overwrite_table(spark.range(2), str(tmp_path), "result").count() == 2
    (tmp_path / "result" / "notes.txt").write_text("mine")
    for output_dir, name in ((tmp_path, "result"), (tmp_path / "result", "notes.txt")):
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(1), str(output_dir), name)
    assert (tmp_path / "result" / "notes.txt").read_text() == "mine"


def test_profile_counts_missing_and_distinct_values(spark, awkward_data):
    profiles = collect_by_key(
        table_profile(spark, awkward_data), "table_name", "column_name"
    )
    for table in ("feed_actions", "listings", "ads"):
        for column, values in query_pandas(awkward_data, f"FROM {table}").items():
            expected = {
                "row_count": len(values),
                "missing": values.isna().sum(),
                "distinct_values": values.nunique(),
            }
            assert_figures(profiles.pop((table, column)), **expected)
    assert not profiles


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_parses_options_by_type():
    argv = ["feed_arm_balance", "tables", "--arms", "[1, 2]", "--alpha", "0.01"]
    args = cli.build_parser(cli.find_jobs()).parse_args(argv)
    assert (args.arms, args.alpha, args.ratios) == ([1, 2], 0.01, None)


def test_cli_runs_job_and_saves_result(spark, tiny_data, tmp_path):
    cli.main(
        [
            "ad_ctr_leaders",
            tiny_data,
            "--places",
            "3",
            "--save",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    (file,) = (tmp_path / "ad_ctr_leaders.csv").glob("*.csv")
    assert pd.read_csv(file)["place"].tolist() == [1, 2, 3]


def test_files_with_index_column_require_matching_headers(spark, tmp_path):
    (input_dir := tmp_path / "users.csv").mkdir()
    for name in ("a.csv", "b.csv"):
        (input_dir / name).write_text(
            ";experiment_variant;version;operating_system;purchase\n7;1;v1;iOS;0\n"
        )
    rows = records(read_table(spark, str(input_dir), "aa_conversion"))
    assert [
        (row["row_id"], row["experiment_variant"], row["purchase"]) for row in rows
    ] == [(7, 1, 0)] * 2
    (input_dir / "c.csv").write_text(
        ";purchase;version;operating_system;experiment_variant\n8;0;v1;iOS;1\n"
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_table(spark, str(input_dir), "aa_conversion").select("purchase").collect()
