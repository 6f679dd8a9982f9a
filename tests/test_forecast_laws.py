"""What every forecast report must hold, whatever the fitted values: rows, sums, pairs and bounds.  All sales are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest

from storecast.plans.baselines import reports as baselines
from storecast.plans.forecasts import nightly, overall, stores
from storecast.plans.sales import reports as sales
from tests.tables import promo, sale, store, write_tables

DAY = dt.timedelta(1)
LAST = dt.date(2023, 12, 31)
N_DAYS = {1: 800, 2: 60, 3: 3}
PARTS = ("trend", "yearly", "weekly", "holidays", "extra_regressors")


def amount(key, day):
    """Store 2 sells nothing on the 29th of a month; store 1 sells less on the Fourth of July."""
    if key == 2 and day.day == 29:
        return 0
    return 100 * key + 10 * day.weekday() + day.day % 3 - 60 * (key == 1 and (day.month, day.day) == (7, 4))


SERIES = {key: {LAST - i * DAY: float(amount(key, LAST - i * DAY)) for i in reversed(range(n))} for key, n in N_DAYS.items()}
TOTAL = Counter()
for _days in SERIES.values():
    TOTAL.update(_days)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rows = [sale(1000 * key + i, str(day), key, y) for key, days in SERIES.items() for i, (day, y) in enumerate(days.items())]
    rows += [rows[5], sale(1, None, 2, 7), sale(2, "2023-02-30", 2, 9)]
    return write_tables(str(tmp_path_factory.mktemp("laws")), rows, [store(2, "Harbor", 1)], [promo(2, "1/1/2023", "1/2/2023", "DD")])


@pytest.fixture(scope="module")
def forecast(spark, data):
    return {(r.store_key, r.ds): r for r in stores.store_forecast(spark, data).collect()}


def errors(pairs):
    apes = [abs((y - yhat) / y) * 100 for y, yhat in pairs if y]
    return pytest.approx((fmean(apes), median(apes)))


def check_parts(rows, holidays):
    by_day = {r.ds: r for r in rows}
    for r in rows:
        assert sum(r[part] for part in PARTS) == pytest.approx(r.yhat)
        if r.ds + 7 * DAY in by_day:
            assert by_day[r.ds + 7 * DAY].weekly == pytest.approx(r.weekly, abs=1e-6)
        assert r.ds in holidays or r.holidays == r.extra_regressors == 0


def test_parts_add_up_and_holiday_effects_make_the_holiday_part(spark, data, forecast):
    names = defaultdict(set)
    for r in sales.us_holiday_calendar(spark, data).collect():
        names[r.ds].add(r.holiday)
    effects = {(r.store_key, r.holiday): r.effect for r in stores.store_holiday_effects(spark, data).collect()}
    rows = stores.store_forecast_components(spark, data).collect()
    assert {(r.store_key, r.ds): pytest.approx(r.yhat) for r in rows} == {key: r.yhat for key, r in forecast.items()}
    for key in N_DAYS:
        own = [r for r in rows if r.store_key == key]
        check_parts(own, names)
        assert any(r.yearly for r in own) == (key == 1)
        for r in own:
            if len(names.get(r.ds, ())) == 1 and (effect := effects[key, min(names[r.ds])]) is not None:
                assert r.holidays + r.extra_regressors == pytest.approx(effect, abs=1e-6)
    assert effects[1, "Independence Day"] < -10
    total = overall.overall_forecast_components(spark, data).collect()
    assert len(total) == N_DAYS[1] + 90
    check_parts(total, names)


def test_layers_bands_and_table_show_the_forecast(spark, data, forecast):
    layers = {(r.store_key, r.layer, r.ds): r.value for r in stores.store_forecast_layers(spark, data).collect()}
    assert len(layers) == sum(n + 3 * (n + 90) for n in N_DAYS.values())
    assert {k[::2]: v for k, v in layers.items() if k[1] == "Actual"} == {(k, d): y for k, days in SERIES.items() for d, y in days.items()}
    bands = {(r.store_key, r.ds): r for r in stores.forecast_intervals(spark, data).collect()}
    assert bands.keys() == forecast.keys()
    for (key, ds), r in forecast.items():
        shown = [layers[key, name, ds] for name in ("Lower Bound", "Forecast", "Upper Bound")]
        assert shown == pytest.approx([r.yhat_lower, r.yhat, r.yhat_upper]) and shown == sorted(shown)
        assert bands[key, ds].band_width == pytest.approx(r.yhat_upper - r.yhat_lower) and bands[key, ds].is_future == r.is_future

    total = {(r.layer, r.ds): r.value for r in overall.overall_forecast_layers(spark, data).collect()}
    assert len(total) == N_DAYS[1] + 3 * (N_DAYS[1] + 90)
    assert {ds: y for (layer, ds), y in total.items() if layer == "Actual"} == TOTAL
    table = sorted(overall.overall_forecast_table(spark, data).collect())
    assert [(r.row_no, r.date) for r in table] == [(i, str(LAST + i * DAY)) for i in range(1, 91)]
    for r in table:
        for text, layer in ((r.forecast, "Forecast"), (r.lower_bound, "Lower Bound"), (r.upper_bound, "Upper Bound")):
            assert text[0] == "$" and text[-3] == "." and float(text[1:]) == pytest.approx(total[layer, LAST + r.row_no * DAY], abs=0.0051)


def test_scores_follow_from_the_predictions(spark, data):
    predicted = defaultdict(list)
    for r in stores.store_forecast_holdout(spark, data).collect():
        assert r.y == SERIES[r.store_key][r.ds]
        predicted[r.store_key].append((r.y, r.yhat))
    found = {r.store_key: r for r in stores.store_forecast_metrics(spark, data).collect()}
    assert found.keys() == predicted.keys() == N_DAYS.keys()
    for key, r in found.items():
        assert (r.n_test, r.n_scored) == (len(predicted[key]), sum(y != 0 for y, _ in predicted[key]))
        assert (r.mape, r.mdape) == errors(predicted[key])
        assert (r.store_label, float(r.total_sales)) == (
            "Harbor" if key == 2 else f"Store {key}", sum(SERIES[key].values()) + 16 * (key == 2))
    assert found[2].n_scored < found[2].n_test

    fitted = [(r.y, r.yhat) for r in overall.overall_forecast(spark, data).where("not is_future").collect()]
    r = overall.overall_metrics_zeros_skipped(spark, data).first()
    assert r.n_scored == len(fitted) and (r.mape, r.mdape) == errors(fitted)


def test_scores_by_position_pair_the_last_days_with_the_last_predictions(spark, data):
    rows = defaultdict(list)
    for r in sorted(stores.store_forecast_as_coded(spark, data).collect()):
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
        rows[r.store_key].append(r)
    found = {r.store_key: r for r in stores.store_metrics_as_coded(spark, data).collect()}
    assert found.keys() == rows.keys() == N_DAYS.keys()
    for key, days in SERIES.items():
        n_train = int(0.8 * len(days))
        train, test = list(days)[:n_train], list(days)[n_train:]
        assert [(r.ds, r.is_future) for r in rows[key]] == [(d, False) for d in train] + [(train[-1] + i * DAY, True) for i in range(1, 91)]
        assert found[key].n_pairs == len(test)
        pairs = zip((days[d] for d in test), (r.yhat for r in rows[key][-len(test):]))
        assert (found[key].mape, found[key].mdape) == errors(pairs)


def test_stored_models_score_later_sales_without_a_refit(spark, data, forecast, tmp_path):
    models = str(tmp_path / "models")
    stores.fit_store_models(spark, data, models)
    later = write_tables(str(tmp_path / "later"), [sale(1000 * key + i, str(LAST - i * DAY), key, 5) for key in N_DAYS for i in range(2)])
    rows = stores.score_fixed_models(spark, later, models).collect()
    assert len(rows) == len(N_DAYS) * 92
    assert all(r.yhat == pytest.approx(forecast[r.store_key, r.ds].yhat) for r in rows)


def test_nightly_run_writes_every_table_and_repeats_no_ticket(spark, data, tmp_path):
    n_sales = sum(N_DAYS.values()) + 1
    n_forecast = sum(n + 90 for n in N_DAYS.values())
    for _ in range(2):
        written = {r.table: r.n_rows for r in nightly.nightly_forecast_refresh(spark, data, str(tmp_path)).collect()}
        assert written == {
            "sales": n_sales, "quarantine": 1, "stores": 1, "promotions": 1, "store_models": 3, "store_forecast": n_forecast,
            "store_holdout_models": 3, "store_metrics": 3, "overall_models": 1, "overall_forecast": N_DAYS[1] + 90, "overall_metrics": 1}


def test_approximate_reports_stay_near_the_exact_ones(spark, data, tmp_path):
    many = [sale(1000 * d + s, f"2023-03-0{d}", s, 1) for d, n in ((1, 10), (2, 900)) for s in range(n)]
    crowd = write_tables(str(tmp_path), [*many, many[0], sale(1, None, 1, 1), sale(2, "2023-03-03", None, 1)])
    found = {r.ds.day: r.approx_stores for r in sales.approx_active_stores_per_day(spark, crowd).collect()}
    assert found.keys() == {1, 2} and found[1] == 10 and abs(found[2] - 900) <= 90

    apes = defaultdict(list)
    for r in baselines.weekday_mean_predictions(spark, data).where("y != 0").collect():
        apes[r.store_key].append(abs((r.y - r.yhat) / r.y) * 100)
    rows = {r.store_key: r for r in baselines.approx_baseline_mdape(spark, data).collect()}
    assert rows.keys() == apes.keys()
    for key, own in apes.items():
        below, upto = (sum(op(a, rows[key].approx_mdape) for a in own) for op in (lambda a, b: a < b - 1e-9, lambda a, b: a <= b + 1e-9))
        assert rows[key].n_scored == len(own) and below - 1 <= len(own) / 2 <= upto + 1 and below < upto
