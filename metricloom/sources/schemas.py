"""Schemas of the source tables. All timestamps are in UTC."""

LOG_TABLES = ("feed_actions", "message_actions")

SCHEMAS = {
    "feed_actions": (
        "user_id bigint, post_id bigint, action string, event_time timestamp, "
        "gender int, age int, os string, source string, exp_group int"
    ),
    "message_actions": (
        "user_id bigint, receiver_id bigint, event_time timestamp, gender int, age int, os string, source string"
    ),
    "registrations": "uid bigint, reg_ts bigint",
    "logins": "uid bigint, auth_ts bigint",
    "ab_results": "unit_id bigint, experiment string, arm string, segment string, metric_value double",
    "aa_conversion": "row_id bigint, experiment_variant int, version string, operating_system string, purchase int",
    "coupons": "card_id bigint, card_nm string, receive_dt date, use_dt date",
    "listings": (
        "id bigint, host_id bigint, room_type string, price string, review_scores_rating string, "
        "host_verifications string, experiences_offered string, neighbourhood_cleansed string, first_review string"
    ),
    "installs": "device_id string, installation_date timestamp, source string, install_cost double",
    "holidays": "ds date, holiday string",
    "ads": (
        "ad_id bigint, xyz_campaign_id bigint, fb_campaign_id bigint, gender string, "
        "impressions bigint, ad_clicks bigint, spent double, approved_conversion bigint"
    ),
    "cars": (
        "car_id bigint, car_name string, fueltype string, aspiration string, carbody string, drivewheel string, "
        "enginetype string, cylindernumber string, wheelbase double, carlength double, carwidth double, "
        "curbweight double, enginesize double, boreratio double, horsepower double, price double"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
