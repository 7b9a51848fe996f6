"""Synthetic edge-case rows: nulls, duplicates, non-finite numbers, boundary values and deliberately malformed text."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

_END_OF_DAY = datetime(2022, 6, 19, 23, 59, 59, 999_999)
_REGISTRATION_TS = 1_601_000_000
_DAY_SECONDS = 86_400
_COMPLETE_CAR = {
    **dict.fromkeys(
        (
            "fueltype",
            "aspiration",
            "carbody",
            "drivewheel",
            "enginetype",
            "cylindernumber",
        ),
        "",
    ),
    **dict.fromkeys(
        ("wheelbase", "carlength", "carwidth", "curbweight", "enginesize", "boreratio"),
        100.0,
    ),
    "horsepower": 90.0,
    "price": 1e6,
}

EDGE_CASE_ROWS = {
    "feed_actions": [
        *[
            {
                "user_id": 1,
                "action": "view",
                "event_time": _END_OF_DAY,
                "os": "iOS",
                "age": 9,
            }
        ]
        * 3,
        {
            "user_id": 1,
            "action": "like",
            "event_time": _END_OF_DAY,
            "os": "Ωs",
            "age": 10,
            "gender": 1,
        },
        {"user_id": 2, "action": "hide", "event_time": datetime(2022, 6, 19), "os": ""},
        {"user_id": 3, "action": "view", "event_time": datetime(2022, 6, 20)},
        {
            "user_id": 4,
            "action": "like",
            "event_time": datetime(2022, 5, 24),
            "exp_group": 1,
        },
        *(
            {
                "user_id": 5,
                "action": "view",
                "event_time": datetime(2022, 5, 25),
                "exp_group": arm,
            }
            for arm in (1, 2, 9)
        ),
        {
            "user_id": 6,
            "action": "view",
            "event_time": datetime(2022, 3, 1, 0, 0, 0, 500),
            "source": "organic",
        },
        {
            "user_id": 6,
            "action": "view",
            "event_time": datetime(2022, 3, 1, 0, 0, 0, 500),
        },
        {
            "user_id": 6,
            "action": "view",
            "event_time": datetime(2022, 3, 8, 0, 0, 0, 499),
            "source": "ads",
        },
    ],
    "message_actions": [
        *[
            {
                "user_id": 1,
                "receiver_id": 7,
                "event_time": _END_OF_DAY,
                "os": "Android",
                "gender": 0,
            }
        ]
        * 2,
        {"user_id": 1, "receiver_id": 7, "event_time": _END_OF_DAY, "os": "web"},
        {"user_id": 1, "receiver_id": 1, "event_time": _END_OF_DAY},
        {"user_id": 8, "event_time": _END_OF_DAY, "age": 130},
    ],
    "registrations": [
        {"uid": 1, "reg_ts": _REGISTRATION_TS},
        {"uid": 2, "reg_ts": _REGISTRATION_TS},
        {"uid": 3, "reg_ts": -1},
    ],
    "logins": [
        *(
            {"uid": 1, "auth_ts": _REGISTRATION_TS + offset}
            for offset in (
                -1,
                _DAY_SECONDS - 1,
                _DAY_SECONDS,
                _DAY_SECONDS,
                31 * _DAY_SECONDS - 1,
                31 * _DAY_SECONDS,
            )
        ),
        {"uid": 1},
        {"uid": 4, "auth_ts": _REGISTRATION_TS},
    ],
    "ab_results": [
        *(
            {
                "unit_id": 2**60 + i,
                "experiment": "promo",
                "arm": "b",
                "metric_value": value,
            }
            for i, value in enumerate(
                [NAN, INF, None, -5.0, -0.0, 37_000.0, *[0.0] * 40]
            )
        ),
        {"unit_id": 1, "experiment": "promo", "arm": "B", "metric_value": 1.0},
        {
            "unit_id": 1,
            "experiment": "button",
            "arm": "lonely",
            "segment": "",
            "metric_value": 3.0,
        },
        {"unit_id": 1, "experiment": "button", "segment": "low", "metric_value": 3.0},
    ],
    "aa_conversion": [
        {
            "row_id": 1,
            "experiment_variant": 1,
            "version": "",
            "operating_system": "AAA",
            "purchase": 1,
        },
        {
            "row_id": 2,
            "experiment_variant": 2,
            "version": "v9",
            "operating_system": "zOS",
            "purchase": 7,
        },
        {"row_id": 3},
    ],
    "coupons": [
        {
            "card_id": 1,
            "card_nm": "Tie",
            "receive_dt": date(2022, 1, 1),
            "use_dt": date(2022, 1, 3),
        },
        *({"card_id": card_id, "card_nm": "Tie"} for card_id in range(1, 64)),
        {
            "card_id": 64,
            "card_nm": "Tie",
            "receive_dt": date(2022, 1, 1),
            "use_dt": date(2022, 1, 4),
        },
        {
            "card_id": 1,
            "card_nm": "tie ",
            "receive_dt": date(2022, 1, 1),
            "use_dt": date(2022, 1, 1),
        },
        {"card_id": 2, "card_nm": "tie ", "use_dt": date(2022, 1, 1)},
    ],
    "listings": [
        *[
            {
                "id": 1,
                "host_id": 1,
                "room_type": "Tent",
                "price": "$1,200.00",
                "experiences_offered": "None",
            }
        ]
        * 2,
        {
            "id": 2,
            "host_id": 1,
            "room_type": "Tent",
            "price": "12\n",
            "first_review": "2019-02-30",
        },
        {
            "id": 3,
            "host_id": 1,
            "room_type": "Cave",
            "price": "1e3",
            "first_review": "2010-01-01",
        },
        {
            "id": 4,
            "host_id": 1,
            "room_type": "Cave",
            "review_scores_rating": "-3.5",
            "first_review": "2010-01-02",
        },
        {
            "id": 5,
            "host_id": 2,
            "host_verifications": "[['a', 'a',b, ]]",
            "experiences_offered": "a.b",
        },
        {
            "id": 6,
            "host_id": 2,
            "host_verifications": "[]",
            "experiences_offered": "A.B",
            "first_review": "2019-2-3",
        },
        {
            "id": 7,
            "host_id": 2,
            "price": "١٢",
            "experiences_offered": "",
            "review_scores_rating": " 93",
        },
    ],
    "installs": [
        *[
            {
                "device_id": "",
                "installation_date": datetime(2020, 5, 4),
                "source": "",
                "install_cost": -0.0,
            }
        ]
        * 2,
        {
            "device_id": "x",
            "installation_date": datetime(2020, 5, 9),
            "source": "",
            "install_cost": NAN,
        },
        {
            "installation_date": datetime(2020, 5, 4),
            "source": "once",
            "install_cost": 0.0,
        },
    ],
    "holidays": [{"ds": date(2020, 5, 4), "holiday": "Äpfel"}],
    "ads": [
        {
            "ad_id": 1,
            "xyz_campaign_id": 1,
            "fb_campaign_id": 1,
            "ad_clicks": 32,
            "approved_conversion": 1,
        },
        {
            "ad_id": 2,
            "xyz_campaign_id": 1,
            "fb_campaign_id": 2,
            "ad_clicks": 32,
            "approved_conversion": 3,
        },
        {
            "ad_id": 3,
            "xyz_campaign_id": 1,
            "fb_campaign_id": 2,
            "ad_clicks": 1,
            "impressions": -4,
            "spent": INF,
        },
        {
            "ad_id": 4,
            "xyz_campaign_id": 2,
            "fb_campaign_id": 3,
            "ad_clicks": 0,
            "impressions": 0,
            "spent": 2.0,
        },
    ],
    "cars": [
        {"car_id": 1},
        {
            "car_id": 2,
            "car_name": " leading",
            "carbody": "lonely",
            "price": 5.0,
            "wheelbase": INF,
        },
        {"car_id": 3, "car_name": "VD", "carbody": "lonely", "price": NAN},
        {"car_id": 4, "car_name": "ÉCLAIR\tgt x", **_COMPLETE_CAR},
    ],
    "embeddings": [
        {"vec_id": -1, "label": 0},
        {"vec_id": -2, "label": 0, "embedding": [1.0] * 63},
        *(
            {"vec_id": -3 - i, "label": 0, "embedding": [1.0] * 63 + [x]}
            for i, x in enumerate((None, NAN, -INF))
        ),
        {"vec_id": -6, "label": 99, "embedding": [0.5] * 64},
        {"vec_id": -7, "embedding": [0.25] * 64},
    ],
}


def write_with_edge_case_rows(source_dir: str, target_dir: Path) -> str:
    """Copy the tables in ``source_dir`` to ``target_dir``, appending each table's edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
