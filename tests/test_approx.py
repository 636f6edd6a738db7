"""Approximate aggregates stay within their stated error of the exact answers."""


from clickguard.plans import analysis


def test_distinct_per_second_within_ten_percent(spark, sf001):
    exact = {r["second"]: r for r in analysis.per_second_distinct(spark, sf001).collect()}
    approx = {r["second"]: r for r in analysis.approx_distinct_per_second(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for s, e in exact.items():
        for c in ("uids", "ips", "impressions"):
            assert abs(approx[s][c] - e[c]) <= 0.1 * e[c]


def test_distinct_counts_within_five_percent(spark, sf001):
    exact = {r["event_type"]: r for r in analysis.distinct_counts_by_type(spark, sf001).collect()}
    approx = {r["event_type"]: r for r in analysis.approx_distinct_counts_by_type(spark, sf001).collect()}
    for t, e in exact.items():
        assert approx[t]["rows"] == e["rows"]
        for c in ("impressions", "ips", "uids"):
            assert abs(approx[t][c] - e[c]) <= 0.05 * e[c]


def test_quantiles_within_rank_error(spark, sf001):
    values = sorted(r["rate"] for r in analysis.ctr_by_uid(spark, sf001).collect())
    [row] = analysis.approx_uid_ctr_quantiles(spark, sf001).collect()
    n = len(values)
    assert row["count"] == n
    for name, q in [("p01", .01), ("p05", .05), ("p25", .25), ("p50", .5), ("p75", .75), ("p95", .95),
                    ("p99", .99)]:
        v = row[name]
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), name
