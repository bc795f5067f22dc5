"""Test weather response parsing. All payloads, including the malformed ones, are synthetic."""

import pyarrow as pa
from pyspark.sql.functions import array_size, col, lit, transform

from lapcast.functions.forecast import extract_raw_slots, read_slot, weather_at
from lapcast.jobs import find_jobs
from tests.support.sample_data import (
    RACE_TIME,
    START,
    make_edge_case_tables,
    payload,
    slot,
    write_tables,
)

VALID_PAYLOAD = payload(slot(0.5, 9))
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "<html></html>",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD + "]",
    VALID_PAYLOAD + " x",
    VALID_PAYLOAD + ',{"end_of_payload":true}] junk',
    VALID_PAYLOAD + VALID_PAYLOAD,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("0.5", "NaN"),
    VALID_PAYLOAD.replace("list", "List"),
    '{"list": {"pop": 1}}',
    '{"list": "[]"}',
    '{"list": null}',
]


def evaluate(spark, payloads, expression) -> list:
    df = spark.createDataFrame(
        pa.table({"payload": pa.array(list(payloads), pa.string())})
    )
    return [row[0] for row in df.select(expression).collect()]


def test_payload_must_be_single_json_object_with_slot_list(spark):
    payloads = [*MALFORMED_PAYLOADS, f"\n {VALID_PAYLOAD} ", payload()]
    sizes = evaluate(spark, payloads, array_size(extract_raw_slots(col("payload"))))
    assert sizes == [None] * len(MALFORMED_PAYLOADS) + [1, 0]


def test_slot_fields_are_parsed_independently(spark):
    cases = [
        (slot(1, -3), (RACE_TIME, 1.0, -3.0)),
        (slot("0.5", 1e-7), (RACE_TIME, None, 1e-7)),
        (slot(True, "NaN"), (RACE_TIME, None, None)),
        (slot([1], 10**25, None), (None, None, 1e25)),
        ({"Pop": 1, "pop": 0.1 + 0.2, "main": [{"temp": 4}]}, (None, 0.1 + 0.2, None)),
        ('{"pop": 1}', (None, None, None)),
        ([{"pop": 1}], (None, None, None)),
        (slot(0, 1, '{"'), ('{"', 0.0, 1.0)),
        (7, (None, None, None)),
        (None, (None, None, None)),
    ]
    text = payload(*[raw_slot for raw_slot, _ in cases])
    (slots,) = evaluate(
        spark, [text], transform(extract_raw_slots(col("payload")), read_slot)
    )
    assert list(map(tuple, slots)) == [expected for _, expected in cases]


def test_weather_uses_first_matching_slot_or_defaults_both_values(spark):
    default = (0.0, 20.0, True)
    cases = {
        payload(slot(0.9, 1, "earlier"), slot(0.2, 11), slot(0.9, 1)): (
            0.2,
            11.0,
            False,
        ),
        payload(slot(0, 20), {"pop": 1}): (0.0, 20.0, False),
        payload({"pop": 1}, slot(0.2, 11)): default,
        payload(slot(None, 11), slot(0.2, 11)): default,
        payload(slot(0.2, None)): default,
        payload(slot(0.2, 11, RACE_TIME + " ")): default,
        **dict.fromkeys(MALFORMED_PAYLOADS, default),
    }
    actual = evaluate(spark, cases, weather_at(col("payload"), lit(RACE_TIME)))
    assert list(map(tuple, actual)) == list(cases.values())


def test_weather_jobs_ignore_duplicate_key_and_reject_injected_sentinel(
    spark, tmp_path
):
    base_payload = payload(slot(0.9, 11), {"dt_txt": "later", "wind": 1, "gust": 2})
    payloads = [
        base_payload.replace("gust", "wind"),
        VALID_PAYLOAD + ',{"end_of_payload":true}] junk',
    ]
    fetches = [
        {"fetch_id": n, "race_id": n, "fetched_at": START, "payload": text}
        for n, text in enumerate(payloads, 1)
    ]
    data_dir = write_tables(
        tmp_path, races=make_edge_case_tables()["races"][:2], forecasts=fetches
    )
    expected = {
        "forecast_slots": {(1, 0.9, 11), (1, None, None)},
        "race_weather": {(1, 0.9, 11), (2, 0, 20)},
        "stream_race_weather": {(1, 0.9, 11), (2, 0, 20)},
        "forecast_revisions": {(1, 0.9, 11)},
    }
    for job, expected_rows in expected.items():
        weather_df = find_jobs()[job](spark, data_dir).select(
            "race_id", "rain_prob", "temp_c"
        )
        assert set(map(tuple, weather_df.collect())) == expected_rows


def test_malformed_payloads_are_reported_by_fetch_id(spark, on_odd):
    report_df = spark.read.parquet(
        f"{on_odd.folder('forecast_slots')}/unreadable_payloads"
    )
    assert dict(report_df.select("fetch_id", "fault").collect()) == {
        6: "not_json",
        9: "not_json",
        12: "not_json",
        14: "empty",
        15: "no_slot_list",
    }
