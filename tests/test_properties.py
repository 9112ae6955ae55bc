"""Property tests: skew-safe running totals and ranking metrics against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators.metrics import ranking_metrics
from ledgerlens.operators.ranking import running_totals

rows_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.integers(-3, 3)),
    min_size=1, max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_st, parts=st.integers(1, 6))
def test_running_totals_match_brute_force(spark, rows, parts):
    data = [(i, g, o, v) for i, (g, o, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, o int, v long")
    got = {
        r["id"]: (r["n"], r["s"])
        for r in running_totals(df, ["g"], ["o", "id"], sums={"s": "v"}, count_name="n", partitions=parts).collect()
    }
    for i, g, o, v in data:
        earlier = [d for d in data if d[1] == g and (d[2], d[0]) <= (o, i)]
        assert got[i] == (len(earlier), sum(d[3] for d in earlier))


scores_st = st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.1, 0.2, 0.5, 0.7, 0.9])), min_size=2, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=scores_st)
def test_auc_equals_pair_count(spark, points):
    df = spark.createDataFrame(points, "isFraud int, score double")
    m = ranking_metrics(df, "score").first()
    pos = [s for y, s in points if y == 1]
    neg = [s for y, s in points if y == 0]
    if not pos or not neg:
        assert m["auc"] is None
        return
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(m["auc"] - wins / (len(pos) * len(neg))) < 1e-12
