"""Tests for parsing tweet and news article dates."""

from datetime import date, datetime

import pytest

from feedloom.functions.dates import normalize_date, tweet_time, to_utc_date
from tests.helpers import assert_maps, settings

NEWS_DATES = {
    "2024-04-06": "2024-04-06 00:00:00",
    " 2024-04-06 15:04\xa0": "2024-04-06 15:04:00",
    "2024-04-06T15:04:05+05:30": "2024-04-06 15:04:05",
    "2024-03-10T02:30:00Z": "2024-03-10 02:30:00",
    "April 6, 2024 3:04:05 pm": "2024-04-06 15:04:05",
    "april 6, 2024 12:04 AM": "2024-04-06 00:04:00",
    "01st April 2024 12:04 PM": "2024-04-01 12:04:00",
    "April 06, 2024 15:04 IST": "2024-04-06 15:04:00",
    "Apr 6, 2024, 5:04 IST": "2024-04-06 05:04:00",
    "29 FEB 2024": "2024-02-29 00:00:00",
    "29 FEB 2023": "",
    "2024-04-06 24:00": "",
    "April 6, 2024 13:04 pm": "",
    "6 Avril 2024": "",
    "April 06, 2024 15:04 MSK": "2024-04-06 15:04:00",
    "April 06, 2024 15:04 cat": "",
    "2024-04-06T15:04:05+99:99": "",
    "3 hours ago": "",
    "": "",
    None: None,
}

TWEET_DATES = {
    "Sun Mar 03 15:13:20 +0000 2024": datetime(2024, 3, 3, 15, 13, 20),
    "MON mar 03 01:13:20 +0530 2024": datetime(2024, 3, 2, 19, 43, 20),
    "Wed Dec 31 22:00:00 -0100 1969": datetime(1969, 12, 31, 23),
    "Fri Feb 30 15:13:20 +0000 2024": None,
    "Sun Mar 3 15:13:20 +0000 2024": None,
    "Xyz Mar 03 15:13:20 +0000 2024": None,
    "Sun Mar 03 15:13:60 +0000 2024": None,
    "Sun Mar 03 15:13:20 +0000 2024\n": None,
    "Sun Mar 03": None,
    None: None,
}


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield spark


def test_normalize_date_preserves_wall_clock_time(zoned):
    assert_maps(zoned, normalize_date, NEWS_DATES)


def test_normalize_date_is_idempotent(spark):
    assert_maps(
        spark,
        normalize_date,
        {normalized: normalized for normalized in NEWS_DATES.values()},
    )


def test_tweet_time_parses_timestamps(zoned):
    assert_maps(zoned, tweet_time, TWEET_DATES)


def test_to_utc_date_ignores_session_time_zone(zoned):
    expected_dates = {
        "Sun Mar 03 01:13:20 +0530 2024": date(2024, 3, 2),
        "Wed Dec 31 23:59:59 +0000 1969": date(1969, 12, 31),
    }
    assert_maps(
        zoned, lambda created_at: to_utc_date(tweet_time(created_at)), expected_dates
    )
