"""Store forecasts: fit every store, forecast 90 days, score holdouts, decompose.

Every store is handled in the same Spark job; one store's series never waits
for another's, and a store too short to fit is reported with a status
instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.dates import parse_business_date
from storecast.functions.errors import abs_pct_error
from storecast.operators import sales as SA
from storecast.operators.features import ModelSpec
from storecast.operators.metrics import error_metrics, pair_from_end
from storecast.operators.model import fit_models
from storecast.operators.scoring import COMPONENTS, holiday_effects, score
from storecast.operators.tables import read_snapshot, write_and_read_snapshot
from storecast.plans import inputs
from storecast.plans.forecasts import pipeline as PL
from storecast.session import scratch_path
from storecast.sources import read_pos_sales

KEYS = ["store_key"]
SPEC = ModelSpec()
# Settings that may differ between stores.
TUNED = ("changepoint_prior_scale", "seasonality_prior_scale")
AS_CODED_SPEC = ModelSpec(holidays=False, regressors=())


def fit_store_models(spark: SparkSession, data_dir: str, model_root: str | None = None,
                     settings_root: str | None = None) -> DataFrame:
    """One model per store, fitted on all its days; the written model table.

    With ``settings_root``, each store is fitted with the settings that
    ``store_forecast_tuning`` last wrote there, if it has any.
    """
    series, _cal = PL.store_series(spark, data_dir)
    settings = read_snapshot(spark, settings_root) if settings_root else None
    if settings is None:
        return PL.fit_and_write(spark, series, KEYS, SPEC, model_root)
    tuned = series.join(settings.select(*KEYS, *TUNED), KEYS, "left").na.fill({name: getattr(SPEC, name) for name in TUNED})
    return PL.fit_and_write(spark, tuned, [*KEYS, *TUNED], SPEC, model_root)


MODEL_TABLE_COLUMNS = ("store_key", "status", "n_obs", "first_ds", "last_ds", "y_scale", "k", "m", "changepoints", "delta",
                       "feature_names", "beta", "sigma")


def store_forecast_model_table(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """One row per store of the feed with its model, stores without dated sales included.

    Every refit is a new snapshot under ``model_root``; earlier ones stay, for
    ``model_changes`` to compare.
    """
    series, _cal = PL.store_series(spark, data_dir)
    stores = read_pos_sales(spark, data_dir).select("store_key").where("store_key is not null").distinct()
    table = stores.join(fit_models(series, KEYS, SPEC), "store_key", "left").select(*MODEL_TABLE_COLUMNS)
    table = table.na.fill({"status": "too_short", "n_obs": 0})
    return write_and_read_snapshot(spark, table, model_root or scratch_path(spark, "store-models"))


def model_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Coefficients that differ between two model tables: ``store_key, name, before, after``, in sales units.

    A store or coefficient that only one table has is null in the other.
    """
    def named(models: DataFrame, value: str) -> DataFrame:
        trend = [F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in ("k", "m", "sigma")]
        bends = F.transform("delta", lambda d, i: F.struct(F.concat(F.lit("delta_"), i + 1).alias("name"), d.alias("value")))
        effects = F.zip_with("feature_names", "beta", lambda n, b: F.struct(n.alias("name"), b.alias("value")))
        return models.select("store_key", "y_scale", F.explode(F.concat(F.array(*trend), bends, effects)).alias("c")).select(
            "store_key", "c.name", (F.col("c.value") * F.col("y_scale")).alias(value))

    return named(earlier, "before").join(named(later, "after"), ["store_key", "name"], "full").where(
        ~F.col("before").eqNullSafe(F.col("after")))


def store_holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and US holiday name, the fitted effect on daily sales; null if it had no such day."""
    series, _cal = PL.store_series(spark, data_dir)
    models = PL.fit_and_write(spark, series, KEYS, SPEC)
    return holiday_effects(models, series, KEYS, SPEC).select("store_key", "holiday", "effect")


def score_fixed_models(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Forecast each store's dates from a stored model table without refitting.

    When ``model_root`` holds a model snapshot, its newest is scored as is;
    otherwise the models are fitted and written first.
    """
    series, cal = PL.store_series(spark, data_dir)
    models = read_snapshot(spark, model_root) if model_root else None
    if models is None:
        models = PL.fit_and_write(spark, series, KEYS, SPEC)
    out = PL.forecast(series, models, cal, KEYS, SPEC)
    return out.select("store_key", "ds", "is_future", "yhat", "yhat_lower", "yhat_upper")


def _store_forecast_rows(spark: SparkSession, data_dir: str, components: bool = False,
                         out_dir: str | None = None, store_key: int | None = None) -> DataFrame:
    return forecast_rows(spark, *PL.store_series(spark, data_dir, store_key), components, out_dir)


def forecast_rows(spark: SparkSession, series: DataFrame, cal: DataFrame, components: bool = False,
                  out_dir: str | None = None) -> DataFrame:
    """Fit every store of ``series`` on all its days and forecast them and the 90 days after; both tables are written."""
    out_dir = out_dir or scratch_path(spark, "store-forecast")
    models = PL.fit_and_write(spark, series, KEYS, SPEC, f"{out_dir}/models")
    fc = PL.forecast(series, models, cal, KEYS, SPEC, components=components)
    return write_and_read_snapshot(spark, fc, f"{out_dir}/forecast")


def store_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   store_key: int | None = None) -> DataFrame:
    """Every store's observed days plus 90 future days with forecast and 80% band.

    With ``store_key``, only that store is read, fitted and returned.
    """
    fc = _store_forecast_rows(spark, data_dir, out_dir=out_dir, store_key=store_key)
    labelled = SA.label_stores(fc, inputs.store_master(spark, data_dir))
    return labelled.select("store_key", "store_label", "ds", "y", "yhat", "yhat_lower",
                           "yhat_upper", "is_future")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper 80% bounds around each store forecast, past and future dates."""
    fc = _store_forecast_rows(spark, data_dir)
    return fc.select("store_key", "ds", "is_future", "yhat", "yhat_lower", "yhat_upper",
                     (F.col("yhat_upper") - F.col("yhat_lower")).alias("band_width"))


def store_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly, weekly, holiday and regressor parts of each store forecast."""
    fc = _store_forecast_rows(spark, data_dir, components=True)
    return fc.select("store_key", "ds", *COMPONENTS, "yhat")


def forecast_layers(fc: DataFrame, keys: list[str]) -> DataFrame:
    """Long chart table: Actual on observed dates, Forecast and both bounds everywhere."""
    actual = fc.where(~F.col("is_future")).select(
        *keys, F.lit("Actual").alias("layer"), "ds", F.col("y").alias("value"))
    bands = fc.select(*keys, "ds", F.col("yhat").alias("Forecast"),
                      F.col("yhat_lower").alias("Lower Bound"),
                      F.col("yhat_upper").alias("Upper Bound"))
    long = bands.unpivot([*keys, "ds"], ["Forecast", "Lower Bound", "Upper Bound"],
                         "layer", "value")
    return actual.unionByName(long.select(*keys, "layer", "ds", "value"))


def store_forecast_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, forecast and band values per store and date, one layer per row."""
    return forecast_layers(_store_forecast_rows(spark, data_dir), KEYS)


def store_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each store's observed days inside its in-sample band."""
    fc = _store_forecast_rows(spark, data_dir).where(~F.col("is_future"))
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    agg = fc.groupBy("store_key").agg(F.count(F.lit(1)).alias("n_days"),
                                      F.count(F.when(inside, 1)).alias("n_inside"))
    return agg.withColumn("coverage", F.col("n_inside") / F.col("n_days"))


def store_forecast_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each store can be fitted, and why not.

    Distinct dated days do not change when a ticket is re-sent, so the raw
    feed is aggregated directly (partial aggregation, no de-duplication shuffle).
    """
    raw = read_pos_sales(spark, data_dir).where(F.col("store_key").isNotNull())
    rows = raw.select("store_key", parse_business_date("business_date").alias("business_date"))
    per_store = rows.groupBy("store_key").agg(
        F.count_distinct("business_date").alias("n_days"))
    n_train = F.floor(F.col("n_days") * F.lit(0.8))
    status = (F.when(F.col("n_days") < 2, F.lit("too_short"))
              .when(n_train < 2, F.lit("too_short_for_holdout"))
              .otherwise(F.lit("ok")))
    return per_store.select("store_key", "n_days", status.alias("status"))


def predicted_holdout(spark: SparkSession, series: DataFrame) -> DataFrame:
    """Each store's last 20% of days with the predictions of a model fitted on the days before."""
    split = PL.training_rows(series, KEYS).checkpoint(eager=True)
    models = PL.fit_and_write(spark, split.where(F.col("is_train")), KEYS, SPEC)
    test = split.where(~F.col("is_train")).select("store_key", "ds", "y", "holidays", "is_holiday")
    return score(models, test, KEYS, SPEC)


def store_forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out days of each store beside the prediction for the same date."""
    series, _cal = PL.store_series(spark, data_dir)
    return predicted_holdout(spark, series).select(
        "store_key", "ds", "y", "yhat", abs_pct_error("y", "yhat").alias("ape"))


def store_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE and MdAPE of each store's holdout forecast, with its total sales."""
    sums = SA.sales_per_day(inputs.sales_rows(spark, data_dir)).checkpoint(eager=True)
    series, _cal = PL.store_series_from(sums)
    m = error_metrics(predicted_holdout(spark, series), KEYS, zeros="skip").select(
        "store_key", F.col("n_pairs").alias("n_test"), "n_scored", "mape", "mdape")
    totals = SA.store_totals(sums).select("store_key", "total_sales")
    out = SA.label_stores(m.join(totals, "store_key", "left"), inputs.store_master(spark, data_dir))
    return out.select("store_key", "store_label", "n_test", "n_scored", "mape", "mdape",
                      "total_sales")


def _as_coded_forecast(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fit on the first 80% without holiday effects; score training dates and 90 days after."""
    series, cal = PL.store_series(spark, data_dir)
    split = PL.training_rows(series, KEYS).checkpoint(eager=True)
    train = split.where(F.col("is_train"))
    models = PL.fit_and_write(spark, train, KEYS, AS_CODED_SPEC)
    fc = PL.forecast(train, models, cal, KEYS, AS_CODED_SPEC)
    return split, fc


def store_forecast_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store forecast as the original screen drew it (see module notes)."""
    _split, fc = _as_coded_forecast(spark, data_dir)
    return fc.select("store_key", "ds", "yhat", "yhat_lower", "yhat_upper", "is_future")


def store_metrics_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores with predictions paired by position from the end, as first coded."""
    split, fc = _as_coded_forecast(spark, data_dir)
    test = split.where(~F.col("is_train")).select("store_key", "ds", "y")
    paired = pair_from_end(test, fc.select("store_key", "ds", "yhat"), KEYS)
    m = error_metrics(paired, KEYS, zeros="skip")
    return m.select("store_key", "n_pairs", "mape", "mdape")
