"""Next-window direction model: features are causal, output is well formed."""

from __future__ import annotations

import random

from tickmetrics.operators.forecast import backtest, bar_features, fit_and_predict
from tickmetrics.plans import dashboard as d


def test_one_prediction_per_symbol_with_held_out_accuracy(spark, sf001):
    out = d.price_direction_model(spark, sf001)
    rows = out.collect()
    symbols = {r.symbol for r in d.list_symbols(spark, sf001).collect()}
    assert {r.symbol for r in rows} <= symbols and len(rows) == len({r.symbol for r in rows})
    for r in rows:
        assert 0.0 <= r.prob_up <= 1.0
        assert r.direction == ("up" if r.prob_up > 0.5 else "down") or abs(r.prob_up - 0.5) < 1e-9
        assert r.test_rows > 0 and r.train_rows > r.test_rows
        assert 0.0 <= r.test_accuracy <= 1.0


def test_label_is_the_next_bar_and_features_use_only_the_past(spark):
    # Made-up series for the test: one symbol, prices 10, 11, 9, 12 in four minutes.
    bars = spark.createDataFrame(
        [("X", i * 60_000, p, 1.0, 0.5, 1.0, p) for i, p in enumerate([10.0, 11.0, 9.0, 12.0])],
        "symbol string, timestamp long, rolling_avg_price double, total_trade_volume double, "
        "price_volatility double, price_range double, vwap double",
    )
    rows = bar_features(bars).orderBy("timestamp").collect()
    assert [r.label for r in rows] == [1.0, 0.0, 1.0, None]
    assert rows[0].ret1 == 0.0 and abs(rows[1].ret1 - 1 / 11) < 1e-12
    assert abs(rows[2].ret2 - (9.0 - 10.0) / 9.0) < 1e-12


def test_nothing_to_learn_from_gives_no_rows(spark):
    # Made-up series for the test: no bars, then a single one.
    schema = (
        "symbol string, timestamp long, rolling_avg_price double, total_trade_volume double, "
        "price_volatility double, price_range double, vwap double"
    )
    for rows in ([], [("X", 0, 10.0, 1.0, 0.5, 1.0, 10.0)]):
        found = fit_and_predict(bar_features(spark.createDataFrame(rows, schema)))
        assert found.collect() == []
        assert found.columns[:4] == ["symbol", "timestamp", "prob_up", "direction"]


def slow_backtest(rows):
    """The same forecasts, worked out bar by bar in order of time."""
    sign = lambda x: 0 if x is None else (x > 0) - (x < 0)
    minus = lambda a, b: None if a is None or b is None else a - b
    series, balance, out = {}, {}, []
    for minute in sorted({r[1] for r in rows}):
        learned = []
        for symbol, _, price, volume, vwap in (r for r in rows if r[1] == minute):
            own = series.setdefault(symbol, [])
            change = flow = None
            if own:
                at, last, last_volume, state, _ = own[-1]
                change, flow = price - last, minus(volume, last_volume)
                out.append((symbol, minute, at, "up" if change >= 0 else "down", "up" if balance.get(state, 0) >= 0 else "down"))
                learned.append((state, 1 if change >= 0 else -1))
            state = (sign(change), sign(minus(vwap, price)), sign(flow), sign(own[-1][4]) if own else 0)
            own.append((minute, price, volume, state, change))
        for state, way in learned:
            balance[state] = balance.get(state, 0) + way
    return sorted(out)


def test_backtest_learns_from_earlier_bars_only(spark):
    # Made-up series for the test: three symbols with gaps, ties and nulls.
    rng, kinds = random.Random(1), "symbol string, timestamp long, rolling_avg_price double, total_trade_volume double, vwap double"
    value = lambda: rng.choice([None, 1.0, 2.0, 3.0])
    rows = [(s, i * 60_000, float(rng.randrange(1, 5)), value(), value()) for s in "ABC" for i in range(150) if rng.random() < 0.8]
    found = sorted(map(tuple, backtest(spark.createDataFrame(rows, kinds)).collect()))
    assert found == slow_backtest(rows)
    assert {r[4] for r in found} == {"up", "down"}
    cut = 75 * 60_000
    changed = [r if r[1] < cut else (r[0], r[1], 9.0 - r[2], None, r[2]) for r in rows if r[1] != cut + 60_000]
    again = sorted(map(tuple, backtest(spark.createDataFrame(changed, kinds)).collect()))
    assert [r[:3] + r[4:] for r in again if r[1] <= cut] == [r[:3] + r[4:] for r in found if r[1] <= cut]


def test_backtest_of_stored_bars(spark, odd):
    tested = d.price_direction_backtest(spark, odd)
    bars = d.scan_metric_job(spark, odd, metric="price").where("rolling_avg_price IS NOT NULL")
    assert tested.count() == bars.count() - bars.select("symbol").distinct().count()
    quality = d.forecast_quality(spark, odd).collect()
    assert sum(r.bars for r in quality) == tested.count() and all(0 <= r.right_share <= 1 for r in quality)
