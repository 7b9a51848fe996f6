"""Check that jobs match their reference SQL and that their output tables are consistent with the returned rows."""

import inspect
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import numpy as np
import pandas as pd
import pytest

from metricloom import plans
from metricloom.cli import find_jobs
from tests.support import assert_same_rows, records, query_pandas, query_records

SQL_JOBS = sorted(
    path.name.removesuffix(".sql") for path in (files(plans) / "sql").iterdir()
)


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    return tmp_path_factory.mktemp("stored")


@pytest.fixture(scope="module")
def runs(spark, awkward_data, stored) -> dict[str, Future]:
    """Return a future of the rows of each job in SQL_JOBS. Jobs run concurrently as they mostly wait on small inputs."""
    jobs = find_jobs()

    def run_job(name: str) -> list[dict]:
        options = (
            {"output": str(stored / name)}
            if "output" in inspect.signature(jobs[name]).parameters
            else {}
        )
        return records(jobs[name](spark, awkward_data, **options))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in SQL_JOBS}


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_reference_sql(runs, awkward_data, job):
    expected = query_records(awkward_data, plans.statement(job))
    assert expected
    assert_same_rows(runs[job].result(), expected)


def test_saved_histogram_matches_returned_campaign_counts(runs, stored):
    bin_counts = Counter(
        row["bin"] for row in runs["campaign_log_impressions"].result()
    )
    histogram = pd.read_parquet(
        stored / "campaign_log_impressions" / "campaigns_per_bin"
    )
    assert dict(zip(histogram["bin"], histogram["campaigns"])) == {
        i: bin_counts[i] for i in range(1, 51)
    }


def test_saved_redemption_delays_match_returned_medians(runs, stored):
    medians = {
        row["card_nm"]: row["median_days"] for row in runs["coupon_redemption"].result()
    }
    for card_name, redemptions in pd.read_parquet(
        stored / "coupon_redemption" / "coupon_uses"
    ).groupby("card_nm"):
        assert medians.pop(card_name) == np.rint(
            redemptions["days"].repeat(redemptions["count"]).median()
        )
    assert set(medians.values()) == {None}


def test_saved_matrix_matches_returned_pairs(runs, stored):
    matrix = pd.read_parquet(
        stored / "experience_top_pairs" / "experience_matrix"
    ).set_index("neighbourhood_cleansed")
    cells = {
        (neighbourhood, col.rstrip("_")): n
        for col in matrix
        for neighbourhood, n in matrix[col].dropna().items()
    }
    pairs = runs["experience_top_pairs"].result()
    assert cells == {
        (row["neighbourhood_cleansed"], row["experiences_offered"]): row["listings"]
        for row in pairs
    }


def test_saved_dummy_names_match_encoded_positions(runs, stored, awkward_data):
    dummy_names = pd.read_parquet(
        stored / "car_dummy_encoding" / "dummy_names"
    ).sort_values("position")["name"]
    cars = query_pandas(awkward_data, "FROM cars").set_index("car_id")
    for row in runs["car_dummy_encoding"].result():
        active_dummies = {
            f"{column}_{level}" for column, level in cars.loc[row["car_id"]].items()
        }
        assert row["dummies"] == [int(name in active_dummies) for name in dummy_names]
