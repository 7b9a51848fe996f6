"""Check jobs against hand-computed results on small inputs covering boundaries, ties, nulls and duplicates."""

import math
from datetime import date, datetime, timedelta

import pytest

from metricloom.functions.clock import DAY_SECONDS as DAY
from metricloom.functions.clock import epoch_seconds
from metricloom.plans import (
    audience,
    cars,
    diagnostics,
    embeddings,
    feed_experiments,
    listings,
    marketing,
    monitoring,
    posts,
    promo,
    reports,
    retention,
    shop,
)
from tests.support import (
    INF,
    NAN,
    assert_figures,
    assert_same_rows,
    collect_by_key,
    only,
    make_experiment_data,
    source,
)

QUARTER_HOUR = timedelta(minutes=15)
START_TIME = datetime(2022, 1, 3)


def table(spark, name: str, columns: str, rows, **defaults):
    """Build a job's ``data`` from tuples of the named columns. Other columns are null unless set in ``defaults``."""
    return source(
        spark,
        name,
        [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def assert_rows_equal(actual_df, *expected_rows):
    assert_same_rows(
        actual_df,
        [dict(zip(actual_df.columns, row, strict=True)) for row in expected_rows],
    )


def test_audience_counts_distinct_unpaid_devices_and_lists_holidays(spark):
    rows = [
        ("a", 1, 0),
        ("a", 1, 0),
        ("b", 1, 0),
        (None, 1, 0),
        ("c", 1, NAN),
        ("d", 2, 1),
        ("a", 4, 0),
    ]
    installs = [
        (device, datetime(2020, 1, day, 23), cost) for device, day, cost in rows
    ]
    data = table(
        spark,
        "installs",
        "device_id installation_date install_cost",
        installs,
        source="s",
    )
    data |= table(spark, "holidays", "holiday", zip("yZ"), ds=date(2020, 1, 1))
    result_df = audience.audience_series(spark, data, holdout=1)
    assert_rows_equal(
        result_df,
        ("s", date(2020, 1, 1), 2, ["Z", "y"], False),
        ("s", date(2020, 1, 4), 1, [], True),
    )


def test_sigma_band_fills_missing_days_and_has_inclusive_bounds(spark):
    rows = [
        (datetime(2020, 1, day),)
        for day, installs in {1: 3, 3: 3, 4: 6}.items()
        for _ in range(installs)
    ]
    data = table(spark, "installs", "installation_date", rows, source="s")
    result_df = audience.installs_sigma_anomalies(spark, data, z=1)
    assert_rows_equal(
        result_df.selectExpr("day(ds)", *result_df.columns[2:]),
        (1, 3, None, None, None, False),
        (2, 0, None, None, None, False),
        (3, 3, 2.0, 1.0, 3.0, False),
        (4, 6, 3.0, 2.0, 4.0, True),
    )


def test_makes_are_corrected_as_whole_words_and_never_trimmed(spark):
    names = ["VD Golf GT", "vdx", " vd", "ŠKO a", None]
    result_df = cars.car_make_cleanup(
        spark, table(spark, "cars", "car_id car_name", enumerate(names))
    )
    expected = [
        ("VD", "valdorin", True),
        ("vdx", "vdx", False),
        ("", "", False),
        ("ŠKO", "ško", False),
    ]
    assert_rows_equal(result_df.drop("car_id"), *expected, (None, None, False))


def test_car_summaries_filter_invalid_rows_independently(spark):
    rows = [
        ("b", 1, 1),
        ("B", 2, 3),
        ("b", 3, 2),
        ("B", 4, 4),
        ("b", NAN, 10),
        ("b", 9, None),
    ]
    defaults = dict.fromkeys([*cars.CATEGORIES, "car_name"], "x") | dict.fromkeys(
        [*cars.MEASURES, "car_id"], 1
    )
    data = table(spark, "cars", "carbody horsepower price", rows, **defaults)
    assert_rows_equal(
        cars.car_category_summary(spark, data).filter("column_name = 'carbody'"),
        ("carbody", 4, 2, "B", 2, 0.5),
    )
    correlations = collect_by_key(
        cars.car_correlations(spark, data), "column_a", "column_b"
    )
    assert_figures(correlations["price", "horsepower"], n=4, r=0.8)
    assert_figures(correlations["price", "price"], n=5, r=1)
    assert_figures(correlations["wheelbase", "price"], n=5, r=None)
    price_stats = only(
        cars.car_measure_summary(spark, data).filter("column_name = 'price'")
    )
    assert_figures(
        price_stats,
        n=5,
        mean=4,
        std=12.5**0.5,
        minimum=1,
        q25=2,
        median=3,
        q75=4,
        maximum=10,
    )


def test_price_on_iqr_fence_is_not_an_outlier(spark):
    data = table(
        spark,
        "cars",
        "price",
        zip([-20, 9, 10, 11, 12, 13, 14, 20, 21, INF]),
        carbody="van",
    )
    assert_rows_equal(
        cars.car_price_box_stats(spark, data),
        ("van", 9, 10.0, 12.0, 14.0, 9.0, 20.0, 1, 1),
    )


def test_cell_normal_confidence_interval_requires_multiple_values(spark):
    rows = [("low", 1), ("low", 3), ("high", 5), ("high", NAN), (None, 7)]
    data = table(
        spark,
        "ab_results",
        "segment metric_value",
        rows,
        experiment="button",
        arm="test",
    )
    cells = collect_by_key(diagnostics.button_cell_summary(spark, data), "segment")
    assert_figures(
        cells.pop("low"),
        1e-6,
        n=2,
        mean=2,
        std=2**0.5,
        q25=1.5,
        ci_low=0.040036,
        ci_high=3.959964,
    )
    assert_figures(cells.pop("high"), n=1, median=5, std=None, ci_low=None)
    assert not cells


def test_centroids_exclude_incomplete_vectors(spark):
    rows = [
        (1, [0, 0]),
        (1, [0, 0]),
        (1, [3, 6]),
        (1, [1]),
        (1, [1, None]),
        (2, [7, 7]),
        (None, [1, 1]),
    ]
    stats_df = embeddings.embedding_cluster_stats(
        spark, table(spark, "embeddings", "label embedding", rows), width=2
    )
    assert_rows_equal(stats_df, (1, 3, [1.0, 2.0], 30.0), (2, 1, [7.0, 7.0], 0.0))


def build_two_arm_feed_sources(spark, day: int):
    """Build feed data with CTRs 1/2 and 0/2 in arm 1, 2/4 and 1/1 in arm 2. A user without views is not a unit."""
    units = [
        (1, 1, 1, 2),
        (1, 2, 0, 2),
        (2, 1, 2, 4),
        (2, 3, 1, 1),
        (2, 4, 1, 0),
        (None, 5, 1, 1),
    ]
    rows = [
        (arm, user, action)
        for arm, user, likes, views in units
        for action in ["like"] * likes + ["view"] * views
    ]
    return table(
        spark,
        "feed_actions",
        "exp_group user_id action",
        rows,
        event_time=datetime(2022, 5, day),
    )


def test_probability_of_superiority_treats_equal_ratios_as_ties(spark):
    result_df = feed_experiments.feed_prob_superiority(
        spark, build_two_arm_feed_sources(spark, 17)
    )
    assert_rows_equal(result_df, (1, 2, 2, 2, 0.0, 0.25), (2, 1, 2, 2, 0.75, 0.25))


def test_unit_metrics_smooth_with_arm_ctr_and_linearize_with_control_ctr(spark):
    assert_rows_equal(
        feed_experiments.feed_unit_metrics(
            spark, build_two_arm_feed_sources(spark, 30)
        ),
        (1, 1, 1, 2, 0.5, 2.25 / 7, 0.5),
        (1, 2, 0, 2, 0.0, 1.25 / 7, -0.5),
        (2, 1, 2, 4, 0.5, 5 / 9, 1.0),
        (2, 3, 1, 1, 1.0, 4 / 6, 0.75),
    )


def test_ctr_density_at_midpoint_between_two_units(spark):
    grid = collect_by_key(
        feed_experiments.feed_ctr_density(spark, build_two_arm_feed_sources(spark, 24)),
        "exp_group",
        "grid_point",
    )
    assert len(grid) == 202
    assert_figures(grid[1, 25], 1e-4, x=0.25, bandwidth=0.307786, density=0.931963)


def test_post_log_odds_deduplicate_viewers_and_ignore_likes_without_views(spark):
    views = [(7, user, "view") for user in (1, 1, 2, 3, 4, 5)] + [
        (8, 1, "view"),
        (9, 1, "view"),
        (None, 1, "view"),
    ]
    likes = [
        (7, 1, "like"),
        (7, 1, "like"),
        (7, 6, "like"),
        (7, 2, "Like"),
        (9, 1, "like"),
        (10, 1, "like"),
    ]
    result_df = posts.post_like_log_odds(
        spark, table(spark, "feed_actions", "post_id user_id action", views + likes)
    )
    rows = collect_by_key(result_df, "post_id")
    expected = {
        "log_odds": -1.386294,
        "std_error": 1.118034,
        "p_value": 0.214998,
        "prob_low": 0.027183,
    }
    assert_figures(
        rows.pop(7),
        1e-4,
        viewers=5,
        likers=1,
        probability=0.2,
        prob_high=0.691046,
        **expected,
    )
    for post_id, probability in ((8, 0), (9, 1)):
        assert_figures(
            rows.pop(post_id),
            probability=probability,
            **dict.fromkeys([*expected, "prob_high"]),
        )
    assert not rows


@pytest.fixture(scope="module")
def scraped(spark):
    columns = "id host_id price review_scores_rating first_review host_verifications experiences_offered"
    rows = [
        *[(1, 1, "$1,000.00", "90.0", "2010-01-02", "['a', 'b', 'a']", "art")] * 2,
        (2, 1, "$10", "92,5", "2010-01-01", "['b']", "art"),
        (3, 2, "$ 95.00", "60", "2019-02-30", "[]", "art"),
        (4, 3, "-2", None, "2011-05-05", "['c']", "none"),
    ]
    return table(spark, "listings", columns, rows, room_type="room")


def test_unparseable_values_become_null_without_dropping_listings(spark, scraped):
    assert_rows_equal(
        listings.listings_clean_load(spark, scraped).select(
            "id", "price", "rating", "verifications", "first_review"
        ),
        (1, 1000.0, 90.0, ["a", "b", "a"], date(2010, 1, 2)),
        (2, 10.0, None, ["b"], date(2010, 1, 1)),
        (3, None, 60.0, [""], None),
        (4, -2.0, None, ["c"], date(2011, 5, 5)),
    )


def test_listing_summaries_count_duplicate_rows_but_deduplicate_hosts(spark, scraped):
    assert_rows_equal(
        listings.host_verification_counts(spark, scraped), ("a", 2), ("b", 2), ("", 1)
    )
    assert_rows_equal(
        listings.listing_room_type_summary(spark, scraped),
        ("room", 5, 1000.0, 3, 80.0, 1000.0),
    )
    assert_rows_equal(
        listings.listing_price_by_year(spark, scraped),
        ("room", 2010, 2, 1000.0),
        ("room", 2011, 1, -2.0),
    )
    ln_10, ln_100, ln_1000 = map(math.log, (10, 100, 1000))
    histogram_df = listings.listing_log_price_histogram(spark, scraped, bins=2)
    assert_rows_equal(
        histogram_df, ("room", 1, ln_10, ln_100, 1), ("room", 2, ln_100, ln_1000, 2)
    )


def test_ad_ratios_are_null_on_zero_denominator_and_round_half_to_even(spark):
    rows = [
        (1, "M", 1600, 800, 400, 1),
        (2, None, 8000, 800, NAN, 3),
        (3, "M", 0, 0, 5, 1),
    ]
    columns = "ad_id gender impressions ad_clicks spent approved_conversion"
    data = table(spark, "ads", columns, rows, xyz_campaign_id=9)
    assert_rows_equal(
        marketing.ad_metrics(spark, data),
        (1, 9, 0.5, 0.5, 0.12),
        (2, 9, 0.1, None, 0.38),
        (3, 9, *[None] * 3),
    )
    summary = collect_by_key(marketing.ad_ratio_summary(spark, data), "metric", "slice")
    assert len(summary) == 6
    assert_figures(
        summary["ctr", "campaign"],
        xyz_campaign_id=9,
        gender=None,
        n=2,
        mean=0.3,
        q25=0.2,
        iqr=0.2,
    )
    assert_figures(
        summary["ctr", "gender"],
        xyz_campaign_id=None,
        gender="M",
        n=1,
        median=0.5,
        std=None,
    )
    assert_rows_equal(
        marketing.ad_ctr_histogram(spark, data, bins=3).select("bin", "ads"),
        (1, 1),
        (2, 0),
        (3, 1),
    )


def test_coupon_type_comparison_uses_rounded_metrics(spark):
    coupons = [
        ("a", 1, 3),
        ("a", 1, 4),
        ("a", 2, None),
        ("a", 3, None),
        ("b", 4, 5),
        ("c", 5, None),
        (None, 6, 2),
    ]
    rows = [
        (coupon_type, card_id, day and date(2022, 1, day))
        for coupon_type, card_id, day in coupons
    ]
    data = table(
        spark, "coupons", "card_nm card_id use_dt", rows, receive_dt=date(2022, 1, 1)
    )
    redemption = collect_by_key(marketing.coupon_redemption(spark, data), "card_nm")
    assert_figures(redemption["a"], issued=3, used=2, rate_pct=66.67, median_days=2)
    pairs = collect_by_key(
        marketing.coupon_type_comparison(spark, data), "card_nm", "base_nm"
    )
    assert len(pairs) == 6
    assert_figures(pairs["a", "b"], rate_ratio_pct=66.67, days_ratio_pct=50)
    assert_figures(pairs["a", "c"], rate_ratio_pct=None, days_ratio_pct=None)
    assert_figures(pairs["c", "a"], rate_ratio_pct=0, days_ratio_pct=None)


def build_bucket_view_sources(spark, views_by_bucket: dict[int, int]):
    rows = [
        (START_TIME + bucket * QUARTER_HOUR,)
        for bucket, count in views_by_bucket.items()
        for _ in range(count)
    ]
    feed = table(
        spark, "feed_actions", "event_time", rows, user_id=1, action="view", os="iOS"
    )
    return feed | source(spark, "message_actions", [])


def test_spike_exceeds_trailing_band_and_centered_band_uses_later_buckets(spark):
    # The unsmoothed bounds are -6 to 12 in bucket 5 and -5 to 13 in bucket 6, which is the last and still open.
    data = build_bucket_view_sources(spark, dict(enumerate([1, 2, 3, 4, 5, 20, 99])))
    alerts_df = monitoring.alert_backtest_by_os(spark, data)
    assert_rows_equal(
        alerts_df,
        ("iOS", "views", START_TIME + 5 * QUARTER_HOUR, 20.0, -6.0, 12.0, 3.0),
    )
    assert_rows_equal(
        monitoring.feed_iqr_corridor(spark, data)
        .filter("metric = 'views'")
        .drop("metric", "bucket_start"),
        *((views, None, None, False) for views in (1, 2, 3)),
        (4, -6.0, 12.0, False),
        *((views, -5.5, 12.5, views > 5) for views in (5, 20, 99)),
    )


def test_slot_is_compared_with_same_slot_on_previous_day(spark):
    slots_df = monitoring.same_slot_deviation(
        spark, build_bucket_view_sources(spark, {0: 4, 96: 1, 97: 2, 98: 1})
    )
    result_df = slots_df.filter("metric = 'views' AND day_ago IS NOT NULL").drop(
        "metric", "bucket_start"
    )
    assert_rows_equal(result_df, ("00:00", 1, 4, -0.75), ("00:15", 2, 0, None))


def test_daily_changes_include_days_without_events(spark):
    changes_df = reports.app_kpi_changes(
        spark, build_bucket_view_sources(spark, {0: 2, 7 * 96: 3})
    ).filter("metric = 'views'")
    rows_by_day = {
        day.day: row for day, row in collect_by_key(changes_df, "event_date").items()
    }
    assert_figures(rows_by_day[4], value=0, change_1d=-1, change_7d=None)
    assert_figures(rows_by_day[10], value=3, change_1d=None, change_7d=0.5)


def test_whale_threshold_is_inclusive_and_revenue_bins_are_right_closed(spark):
    data = make_experiment_data(
        spark, "promo", {"a": [0, 0, NAN], "b": [0, 1_000, 1_000, 2_000, 3_000, 37_000]}
    )
    assert_rows_equal(
        promo.promo_spend_segments(spark, data),
        ("control", "not paying", 2, 0.0, 0.0, 1.0, None),
        ("test", "not paying", 1, 0.0, 0.0, 1 / 6, 0.0),
        ("test", "paying", 4, 7_000.0, 1_750.0, 4 / 6, 7 / 44),
        ("test", "whale", 1, 37_000.0, 37_000.0, 1 / 6, 37 / 44),
    )
    metrics_df = promo.promo_monetization(spark, data)
    assert_rows_equal(
        metrics_df,
        ("control", 2, 0, 0.0, 0.0, 0.0, None),
        ("test", 6, 5, 44e3, 500 / 6, 44e3 / 6, 8_800.0),
    )
    histogram_df = promo.promo_revenue_histogram(spark, data, bins=2).select(
        "spend_segment", "bin", "users"
    )
    assert_rows_equal(
        histogram_df,
        ("paying", 1, 3),
        ("paying", 2, 1),
        ("whale", 1, 1),
        ("whale", 2, 0),
    )


def test_id_quantile_cutoff_is_truncated(spark):
    rows = [(1, 0), (2, 5), (3, 0), (4, 7)]
    data = table(
        spark, "ab_results", "unit_id metric_value", rows, experiment="promo", arm="b"
    )
    assert_rows_equal(
        promo.promo_id_quantile_split(spark, data, probability=0.5),
        ("lower", "not paying", 1, 1.0, 0.0),
        ("upper", "not paying", 1, 1 / 3, 0.0),
        ("upper", "paying", 2, 2 / 3, 6.0),
    )


def test_first_touch_attribution_breaks_ties_by_min_source(spark):
    start = datetime(2022, 1, 9, 23)
    week = timedelta(days=7)
    visits = [
        (1, start, "organic"),
        (1, start + week, "a"),
        (2, start, "ads"),
        (2, start + week - QUARTER_HOUR, "ads"),
    ]
    data = table(spark, "feed_actions", "user_id event_time source", visits)
    data |= table(
        spark,
        "message_actions",
        "user_id source",
        [(1, "ads"), (3, None)],
        event_time=start,
        receiver_id=4,
    )
    result_df = retention.app_retention_by_source(spark, data)
    monday = date(2022, 1, 3)
    assert_rows_equal(
        result_df,
        ("ads", monday, 0, 2, 1.0),
        ("ads", monday, 1, 1, 0.5),
        (None, monday, 0, 1, 1.0),
    )


def build_game_sources(spark, players: dict[str, list[int]]):
    """Build game data from a mapping of registration time to login offsets in seconds. Player IDs start at 0."""
    reg_times = [epoch_seconds(timestamp) for timestamp in players]
    logins = [
        (uid, reg_times[uid] + offset)
        for uid, offsets in enumerate(players.values())
        for offset in offsets
    ]
    registrations = table(spark, "registrations", "uid reg_ts", enumerate(reg_times))
    return registrations | table(
        spark, "logins", "uid auth_ts", [*logins, (0, None), (99, reg_times[0])]
    )


def test_periods_use_elapsed_time_and_cohorts_use_calendar_time(spark):
    players = {
        "2020-07-01 12:00": [-1, 0, 31 * DAY, 62 * DAY, 62 * DAY],
        "2020-07-01 23:00": [0, 2 * DAY - 1],
    }
    data = build_game_sources(
        spark, players | {"2020-07-01 01:00": [], "2020-08-03": [0, 7 * DAY]}
    )
    july, august = date(2020, 7, 1), date(2020, 8, 1)
    expected = [
        (0, july, 0),
        (0, july, 1),
        *[(0, july, 2), (1, july, 0), (3, august, 0)] * 2,
    ]
    assert_rows_equal(retention.cohort_activity(spark, data), *expected)
    assert_rows_equal(retention.long_lived_player_visits(spark, data), (july, 2, 1))
    assert_rows_equal(
        retention.retention_monthly(spark, data), (july, 1, 1, 0.5), (july, 2, 1, 0.5)
    )
    assert_rows_equal(
        retention.retention_rolling(spark, data, horizon=2),
        (july, 1, 2, 1.0),
        (july, 2, 1, 0.5),
    )
    weekly_df = retention.retention_weekly_matrix(spark, data).select(
        "cohort", "p0", "p1", "p4", "p8"
    )
    assert_rows_equal(
        weekly_df,
        (date(2020, 6, 29), 2, None, 1, 1),
        (date(2020, 8, 3), 1, 1, None, None),
    )


def test_retention_curve_tracks_oldest_players_through_last_period(spark):
    players = {
        "2015-12-31 23:59:59": [0, 1_500 * DAY, 1_501 * DAY],
        "2020-01-01": [DAY],
        "2020-02-09 12:00": [0],
    }
    data = build_game_sources(spark, players)
    curve = collect_by_key(retention.retention_curve(spark, data), "period")
    assert sorted(curve) == [*range(1_501)]
    assert_figures(curve[0], eligible=2, users=1, share=0.5)
    assert_figures(curve[39], eligible=1, users=0)
    assert_figures(curve[1_500], eligible=1, users=1, share=1)
    assert_rows_equal(retention.retention_monthly(spark, data))
    assert_rows_equal(
        retention.registrations_by_year(spark, data), (2015, 1, 1 / 3), (2020, 2, 2 / 3)
    )


def test_purchase_tables_keep_empty_cells_and_undefined_odds(spark):
    rows = [
        ("A", "v1", 0, 1),
        *[("A", "v1", 0, 0)] * 2,
        ("A", "v1", 1, 1),
        ("a", "v2", 0, 0),
        (None, "v1", 0, 1),
    ]
    data = table(
        spark,
        "aa_conversion",
        "operating_system version experiment_variant purchase",
        rows,
    )
    cells = collect_by_key(
        shop.purchase_crosstab(spark, data), "operating_system", "version", "purchase"
    )
    assert len(cells) == 18
    assert_figures(cells["A", "v1", 1], n=2, row_share=0.5, system_share=0.5)
    assert_figures(cells["A", "v2", 0], n=0, row_share=None, system_share=0)
    assert_figures(cells["A", None, None], n=4, row_share=1, system_share=1)
    assert_rows_equal(
        shop.purchase_odds_table(spark, data),
        ("A", 0, 1, 2, 0.5, -math.log(2), True, 1.0),
        ("A", 1, 1, 0, None, None, False, None),
        ("a", 0, 0, 1, 0.0, None, False, 0.0),
    )
