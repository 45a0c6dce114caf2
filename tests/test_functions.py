from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from recgraph import Period, Study
from recgraph.functions.dates import build_date_spine, parse_utc_date, window_bounds
from recgraph.functions.urls import url_parameter_for_host, url_host, url_parameter
from recgraph.functions.values import nullify_blank_pair
from recgraph.operators.shaping import conform_to_schema, fill_missing
from recgraph.sources.releases import format_release_timestamp
from tests.samples import SITE
from tests.support import collect_values_by_key, make_df, jan, collect_rows

HOST = "www.video.example"

# Synthetic URLs, many intentionally malformed, mapped to the expected (host, v parameter).
URL_CASES = {
    f"{SITE}/watch?t=1&v=A#x": (HOST, "A"),
    f"{SITE}/watch?v=A&v=B": (HOST, "A"),
    f"{SITE}/watch?prev=B&v=A": (HOST, "A"),
    f"{SITE}/watch?v=%41+%C3%A9%2541": (HOST, "A é%41"),
    f"{SITE}:443/other?v=A": (HOST, "A"),
    f"{SITE}?v=A": (HOST, "A"),
    f"{SITE}/watch?v=A&from=çalmõ": (HOST, "A"),
    f"{SITE}/watch?trail={'x' * 200_000}&v=A": (HOST, "A"),
    f"https://guest@{HOST}/watch?v=A": (HOST, "A"),
    f"//{HOST}/watch?v=A": (HOST, "A"),
    f"{SITE}/watch?v=": (HOST, ""),
    f"{SITE}/watch?vv=A&V=A": (HOST, None),
    f"{SITE}/watch#t=1&v=A": (HOST, None),
    f"{SITE}@evil.example/watch?v=A": ("evil.example", "A"),
    f"{SITE}.evil.example/watch?v=A": (f"{HOST}.evil.example", "A"),
    "https://wwwxvideo.example/watch?v=A": ("wwwxvideo.example", "A"),
    "https://WWW.Video.example/watch?v=A": ("WWW.Video.example", "A"),
    "https://my_site.example:80/?v=A": ("my_site.example", "A"),
    f"{HOST}/watch?v=A": (None, "A"),
    "https://www.vidéo.example/watch?v=A": (None, None),
    f"{SITE}/watch?v=A…": (None, None),
    f"{SITE}/watch?v=A&x=€": (None, None),
    f"{SITE}/😀?v=A": (None, None),
    f"{SITE}/watch?v=A B": (None, None),
    f"{SITE}/watch?v=A&q=%zz": (None, None),
    f"{SITE}/watch?v=A\n": (None, None),
    f"{SITE}/watch?v=A&list[]=1": (None, None),
    "timed out": (None, None),
    "": (None, None),
    None: (None, None),
}


def test_parses_url_host_and_query_parameter(spark):
    url_col = F.col("url")
    parts = F.struct(
        url_host(url_col),
        url_parameter(url_col, "v"),
        url_parameter_for_host(url_col, HOST, "v"),
    )
    parsed = make_df(spark, "url string", zip(URL_CASES)).withColumn("parts", parts)
    assert collect_values_by_key(parsed, "url", "parts") == {
        url: (host, video_id, video_id if host == HOST else None)
        for url, (host, video_id) in URL_CASES.items()
    }


def test_parse_utc_date_requires_valid_timestamp_in_exact_format(spark):
    expected = {
        "2020-02-29T23:59:59.999Z": date(2020, 2, 29),
        "2019-12-01T00:00:00.000Z": date(2019, 12, 1),
        **dict.fromkeys(
            [
                "2019-02-30T10:00:00.000Z",
                "0000-00-00T00:00:00.000Z",
                "2019-12-01T24:00:00.000Z",
                "2019-12-01T08:00:00Z",
                "2019-12-01T08:00:00.000Z\n",
                "",
                None,
            ]
        ),
    }
    parsed = make_df(spark, "at string", zip(expected)).withColumn(
        "day", parse_utc_date(F.col("at"))
    )
    assert collect_values_by_key(parsed, "at", "day") == expected


def test_pair_is_nullified_only_when_both_values_are_blank(spark):
    pairs = make_df(
        spark, "a string, b string", [("", ""), (None, ""), ("", "A"), (" ", None)]
    )
    assert collect_rows(pairs.withColumns(nullify_blank_pair("a", "b"))) == Counter(
        [(None, None), (None, None), ("", "A"), (" ", None)]
    )


def test_conform_to_schema_reorders_casts_and_nullifies_blank_numbers(spark):
    raw = make_df(
        spark, "n string, extra int, id string", [("3000000000", 0, "a"), ("", 0, "")]
    )
    conformed = conform_to_schema(raw, "id string, n bigint")
    assert collect_rows(conformed) == Counter([("a", 3_000_000_000), ("", None)])


def test_fill_missing_keeps_values_and_adds_absent_columns(spark):
    filled = fill_missing(
        make_df(spark, "a int", [(0,), (None,)]), {"a": F.lit(7), "b": F.lit(8)}
    )
    assert collect_rows(filled) == Counter([(0, 8), (7, 8)])


def test_date_spine_with_window_bounds(spark):
    date_spine = build_date_spine(spark, Period(jan(10), jan(11)))
    assert collect_rows(
        date_spine.select("day", *window_bounds(F.col("day"), 3, -2))
    ) == Counter([(jan(10), jan(6), jan(8)), (jan(11), jan(7), jan(9))])


def test_release_timestamp_is_formatted_in_utc():
    local_time = datetime(2020, 2, 20, 22, 4, 5, tzinfo=timezone(timedelta(hours=-5)))
    assert format_release_timestamp(local_time) == "20200221-030405"


def test_share_period_includes_lookback_window():
    assert Study().share_period == Period(date(2019, 8, 22), date(2020, 2, 20))
    assert Study(offset_days=-7).share_period == Period(
        date(2019, 8, 15), date(2020, 2, 13)
    )


def test_periods_split_and_subtract():
    week = Period(jan(1), jan(7))
    assert week.split(4) == [Period(jan(1), jan(4)), Period(jan(5), jan(7))]
    assert week.without({jan(1), jan(4)}) == [
        Period(jan(2), jan(3)),
        Period(jan(5), jan(7)),
    ]


@pytest.mark.parametrize(
    "impossible",
    [{"start": jan(2), "end": jan(1)}, {"window_days": 0}, {"align": "middle"}],
)
def test_study_rejects_invalid_parameters(impossible):
    with pytest.raises(ValueError):
        Study(**impossible)
