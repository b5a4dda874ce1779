"""Exact half-up rounding of ratios against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipstats.functions.columns import engagement_rate, exact_ratio_half_up

counts = st.integers(min_value=0, max_value=50_000_000_000)


def expected_rate(likes, comments, views):
    if views == 0:
        return None
    return (Decimal(100 * (likes + comments)) / Decimal(views)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(counts, counts, counts), min_size=1, max_size=200))
def test_engagement_rate_is_exact(spark, rows):
    rows = rows + [(20, 3, 640), (1, 0, 0), (1, 0, 8), (0, 0, 5), (3_000_000_000, 0, 7)]
    df = spark.createDataFrame(rows, "likes bigint, comments bigint, views bigint")
    got = df.select(engagement_rate(F.col("likes"), F.col("comments"), F.col("views")).alias("r")).collect()
    want = [expected_rate(*r) for r in rows]
    assert [r["r"] for r in got] == want


def test_half_up_away_from_zero_for_negative_ratios(spark):
    df = spark.createDataFrame([(-5, 10), (5, -10), (-1, 3), (7, 2)], "n bigint, d bigint")
    got = [r[0] for r in df.select(exact_ratio_half_up(F.col("n"), F.col("d"), 0)).collect()]
    assert got == [Decimal("-1"), Decimal("-1"), Decimal("0"), Decimal("4")]
