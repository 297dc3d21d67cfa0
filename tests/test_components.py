"""Connected components against a plain search, and dates under any session zone."""

from datetime import date

from corpuslex.functions.times import utc_date
from corpuslex.operators.components import connected_components


def test_long_chains_stars_and_odd_edges(spark):
    chain = [(k * 37 % 101, (k + 1) * 37 % 101) for k in range(100)]  # one chain through 0..100 in mixed order
    star = [(200, k) for k in range(201, 230)]
    odd = [(300, 300), (None, 301), (302, None), (201, 200), (400, 401), (400, 401)]
    edges = spark.createDataFrame([*chain, *star, *odd], "x long, y long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(101)} | {k: 200 for k in range(200, 230)} | {400: 400, 401: 400}
    assert connected_components(edges.limit(0)).count() == 0


def test_utc_date_does_not_follow_the_session_zone(spark):
    rows = spark.sql("select timestamp_micros(1767225600000000 - 1) as t union all select timestamp_micros(1767225600000000)")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert {r[0] for r in rows.select(utc_date("t")).collect()} == {date(2025, 12, 31), date(2026, 1, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
