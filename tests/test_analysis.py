"""Attribution, profiling and window operators on small hand-made tables."""


from clickguard.functions.events import alert_id_from_ip, alert_line
from clickguard.operators import attribution as A
from clickguard.operators import profiling as P
from clickguard.operators import windows as W
from tests.events import events

T0 = 1780272000  # 2026-06-01 00:00:00 UTC


def _one_user_minute(spark):
    rows = [{"eventType": "display", "uid": "u1", "impressionId": i, "timestamp": T0 + 300, "ip": "a"}
            for i in ("i1", "i2")]
    rows += [{"eventType": "click", "uid": "u1", "impressionId": i, "timestamp": T0 + 310, "ip": "a"}
             for i in ("i1", "i1", "i9")]
    return events(spark, rows)


def test_join_and_rates(spark):
    ev = _one_user_minute(spark)
    d, c = A.displays_of(ev), A.clicks_of(ev)
    assert A.join_impressions(d, c).count() == 3
    [g] = A.ctr_groups(d, c).collect()
    assert (g["displays"], g["clicks"], g["rate"]) == (3, 2, 2 / 3)
    [u] = A.ctr_by_key(ev).collect()
    assert u["rate"] == 3 / 2
    flags = {r["impressionId"]: (r["matched_clicks"], r["unclicked"]) for r in A.flag_unclicked(d, c).collect()}
    assert flags == {"i1": (2, False), "i2": (0, True)}
    assert A.clicks_with_display(c, d).count() == 2
    assert [r["impressionId"] for r in A.orphan_clicks(c, d).collect()] == ["i9"]


def test_minute_of_hour_versus_calendar(spark):
    ev = events(spark, [{"eventType": "display", "uid": "u", "timestamp": T0 + 36300},
                        {"eventType": "display", "uid": "u", "timestamp": T0 + 39900}])
    d, c = A.displays_of(ev), A.clicks_of(ev)
    assert A.ctr_groups(d, c).count() == 1
    assert A.ctr_groups(d, c, calendar=True).count() == 2


def test_exclude_keys_is_exact(spark):
    ev = events(spark, [{"uid": "u1"}, {"uid": "U1"}, {"uid": None}, {"uid": " u2"}, {"uid": "u2"}])
    listed = spark.createDataFrame([("u1",), ("u1",), ("u2 ",)], "uid string")
    kept = sorted((r["uid"] or "") for r in A.exclude_keys(ev, listed).collect())
    assert kept == ["", " u2", "U1", "u2"]


def test_distinct_counts_count_null_once(spark):
    ev = events(spark, [{"eventType": "click", "ip": "a"}, {"eventType": "click", "ip": "a"},
                        {"eventType": "click", "ip": None}])
    rows = {r["event_type"]: r for r in P.distinct_counts(ev).collect()}
    assert rows["click"]["ips"] == 2 and rows["display"]["rows"] == 0


def test_same_second_repeats(spark):
    ev = events(spark, [{"eventType": "click", "ip": ip, "timestamp": t}
                        for t, ip in [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b")]])
    assert [(r["second"], r["ratio"]) for r in P.same_second_repeats(ev, "ip").collect()] == [(1, 1.5)]


def test_heavy_clickers_threshold(spark):
    rows = [{"eventType": "click", "uid": "u39"}] * 39 + [{"eventType": "click", "uid": "u40"}] * 40
    assert [r["uid"] for r in A.heavy_clickers(events(spark, rows)).collect()] == ["u40"]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "x double")
    assert [r["n"] for r in P.histogram(df, "x", 2).orderBy("bin").collect()] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = P.histogram(const, "x", 10).orderBy("bin").collect()
    assert rows[0]["bin_lo"] == 2.5 and rows[-1]["bin_hi"] == 3.5 and sum(r["n"] for r in rows) == 2
    assert P.histogram(spark.createDataFrame([], "x double"), "x", 10).count() == 0


def test_alert_ids(spark):
    df = spark.createDataFrame([("1.11.1.1",), ("11.1.1.1",), ("::1",), (" 1.2.3.4",), ("",),
                                ("99999999999999999999",), (None,)], "ip string")
    assert [r[0] for r in df.select(alert_id_from_ip("ip")).collect()] == [11111, 11111, None, None,
                                                                           None, None, None]


def test_alert_line_keeps_nulls_and_unicode(spark):
    df = spark.createDataFrame([("click", "ü\"x", 5, None, "i")],
                               "eventType string, uid string, timestamp long, ip string, impressionId string")
    [line] = [r[0] for r in df.select(alert_line()).collect()]
    assert line == 'Alert : {"eventType":"click","uid":"ü\\"x","timestamp":5,"ip":null,"impressionId":"i"}'


def test_sliding_windows_and_outer_join(spark):
    ev = events(spark, [{"eventType": "display", "uid": "u", "timestamp": 7}])
    got = W.sliding_counts(ev, "uid").orderBy("window_start").collect()
    assert [(r["window_start"], r["window_end"], r["n"]) for r in got] == [(0, 10, 1), (5, 15, 1)]
    ev = events(spark, [{"eventType": "display", "uid": "u", "timestamp": 4, "topic": "displays"},
                        {"eventType": "click", "uid": "u", "timestamp": 5, "topic": "clicks"}])
    pairs = W.window_outer_join(ev.where("topic = 'displays'"), ev.where("topic = 'clicks'")).collect()
    assert len(pairs) == 1 and pairs[0]["click_seq"] is None


def test_late_arrivals_law(spark, sf001):
    from clickguard.sources.tables import read_table
    ev = read_table(spark, sf001, "ad_events")
    ten = {r["seq"] for r in W.late_arrivals(ev, 10).collect()}
    sixty = {r["seq"] for r in W.late_arrivals(ev, 60).collect()}
    assert sixty <= ten and ten


def test_describe_top_ties_go_to_smallest(spark):
    ev = events(spark, [{"eventType": "click", "uid": u, "timestamp": t}
                        for u, t in [("b", 9), ("a", 10), ("b", 9), ("a", 10)]])
    rows = {r["column"]: r for r in P.describe_columns(ev).where("event_type = 'click'").collect()}
    assert rows["uid"]["top"] == "a" and rows["uid"]["freq"] == 2
    assert rows["timestamp"]["top"] == "9" and (rows["timestamp"]["first"], rows["timestamp"]["last"]) == (9, 10)
    assert rows["ip"]["count"] == 0 and rows["ip"]["top"] is None
