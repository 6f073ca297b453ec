from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickstar.functions import (
    csv_fields,
    csv_unquote,
    family_column,
    hour_key,
    parse_int32,
    referrer_host,
    surrogate_key,
    url_country_code,
)
from clickstar.functions.calendar import calendar_columns, utc_date


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# Keys of an independent Murmur3 x86 32-bit (seed 42) model, as absolute values.
KNOWN_KEYS = {
    "fr": 48604427,
    "de": 71266719,
    "cl": 668074413,
    "uk": 888975449,
    "gb": 1291759266,
    "au": 748609754,
    "vn": 1148140375,
    "Chrome": 1595010772,
    "Mobile Safari": 1347278667,
    "Other": 1422809917,
    "iOS": 2033765168,
    "Mac OS X": 726651016,
}


def test_surrogate_key_matches_known_values(spark):
    names = list(KNOWN_KEYS)
    assert one_col(spark, names, surrogate_key) == [KNOWN_KEYS[n] for n in names]


def test_surrogate_key_null_and_case(spark):
    assert one_col(spark, [None, "FR", "fr"], surrogate_key) == [None, one_col(spark, ["FR"], surrogate_key)[0], 48604427]
    assert one_col(spark, ["FR"], surrogate_key)[0] != 48604427


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference model: Murmur3 x86 32-bit with trailing bytes mixed one by one, sign-extended."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF

    def mix_k(k: int) -> int:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * c2) & 0xFFFFFFFF

    def mix_h(h: int, k: int) -> int:
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    n = len(data) - len(data) % 4
    for i in range(0, n, 4):
        h = mix_h(h, mix_k(int.from_bytes(data[i : i + 4], "little")))
    for b in data[n:]:
        signed = b - 256 if b > 127 else b
        h = mix_h(h, mix_k(signed & 0xFFFFFFFF))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_surrogate_key_against_reference_model(spark):
    texts = ["", "a", "ab", "abc", "abcd", "Samsung Internet", "Åbelor", "日本語", "x" * 37]
    expected = [abs(murmur3_32(t.encode("utf-8"))) for t in texts]
    assert one_col(spark, texts, surrogate_key) == expected


@pytest.mark.parametrize(
    "ts,key",
    [("2020-06-04 00:10:00", 4062020), ("2020-12-31 23:00:00", 2331122020), ("2020-01-01 09:59:59", 901012020)],
)
def test_hour_key(spark, ts, key):
    assert one_col(spark, [ts], lambda c: hour_key(c.cast("timestamp_ntz"))) == [key]


def test_hour_key_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on a spring-forward day does not exist in that zone; the wall time must stay.
        assert one_col(spark, ["2020-03-08 02:30:00"], lambda c: hour_key(c.cast("timestamp_ntz"))) == [208032020]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "url,code",
    [
        ("https://www.shop.example.co.uk/x", "uk"),
        ("https://WWW.SHOP.EXAMPLE.FR:8443/x", "fr"),
        ("https://www.shop.example.fr?a=b", "fr"),
        ("https://www.shop.example.fr#top", "fr"),
        ("www.shop.example.fr/x", None),
        ("https://shop.example.com.au/bijou-ç.html", "au"),
        ("https://shop.example.com/p 1", "com"),
        (None, None),
    ],
)
def test_url_country_code(spark, url, code):
    assert one_col(spark, [url], url_country_code) == [code]


def test_referrer_host_labels(spark):
    got = one_col(spark, ["Undefine", "", "nohost", "https://Search.Example.com/q?x", None], referrer_host)
    assert got == ["(none)", "(empty)", "(invalid)", "search.example.com", "(none)"]


@pytest.mark.parametrize(
    "text,value",
    [("123", 123), (" 123", 123), ("0123", 123), ("+7", 7), ("-7", -7), ("\t42\n", 42), ("", None), ("abc", None),
     ("1.5", None), ("99999999999", None), ("2147483647", 2147483647), ("2147483648", None), (None, None)],
)
def test_parse_int32(spark, text, value):
    assert one_col(spark, [text], parse_int32) == [value]


def test_csv_fields_and_unquote(spark):
    line = '"Savake, Republic of",FR,"",,NA,004,"say ""hi"""'
    df = spark.createDataFrame([(line,), ("",)], "line string")
    fields = df.select(F.transform(csv_fields(F.col("line")), csv_unquote).alias("f")).collect()
    assert fields[0].f == ["Savake, Republic of", "FR", None, None, "NA", "004", 'say "hi"']
    assert fields[1].f == [None]


def test_family_rules_first_match_wins(spark):
    rules = [("Edg/", "Edge"), ("Chrome/", "Chrome"), ("Safari/", "Safari")]
    uas = [
        "Mozilla/5.0 Chrome/83.0 Safari/537.36 Edg/83.0",
        "Mozilla/5.0 Chrome/83.0 Safari/537.36",
        "mozilla/5.0 chrome/83.0",
        None,
        "curl/7.68.0",
    ]
    assert one_col(spark, uas, lambda c: family_column(rules, c)) == ["Edge", "Chrome", "Other", "Other", "Other"]


def test_family_rules_long_lists_chain(spark):
    rules = [(f"tok{i}\\b", f"F{i}") for i in range(450)]
    assert one_col(spark, ["x tok449 y", "tok7", "none"], lambda c: family_column(rules, c)) == ["F449", "F7", "Other"]


def test_calendar_columns(spark):
    df = spark.createDataFrame([("2020-02-29 23:15:00",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    cal = calendar_columns(F.col("t"))
    row = df.select(*[v.alias(k) for k, v in cal.items()]).first().asDict()
    assert row["day_of_week"] == "Saturday" and row["day_of_week_short"] == "Sat"
    assert (row["day_of_month"], row["month"], row["year"], row["hour"]) == (29, 2, 2020, 23)


def test_utc_date(spark):
    df = spark.createDataFrame([("2020-01-01 23:30:00",)], "s string").select(F.to_timestamp("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        t = spark.createDataFrame([(1577921400,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert str(t.select(utc_date(F.col("t"))).first()[0]) == "2020-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.count() == 1
