"""Monthly revenue forecast with seasonality and prediction intervals.

Additive model fitted on complete months of the company-wide series:
``Value = b t + m(calendar month) + e``, by least squares on both parts at once.
The slope comes from values and ``t`` (months since the first month) less their
means over the same calendar month, so that the season cannot leak into it.
``Trend`` has the mean of the month effects as its level and ``Seasonal`` is a
month's distance from it. The interval is the usual one for a new observation:
its error has ``n`` less the number of fitted terms as degrees of freedom, and it
widens with the distance from the fitted months. No calendar month occurs twice
in a series of a year or less, which leaves all fitted columns null; so are the
bounds while no degree of freedom is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.calendar import month_index
from salescope.operators.measures import complete_month
from salescope.operators.reports import company_series
from salescope.schema import MONTH_COL
from salescope.sources.inputs import read_input

Z_95 = 1.959964


def seasonal_forecast(series: DataFrame, horizon: int = 12, z: float = Z_95) -> DataFrame:
    """Fitted and projected months with trend, seasonal index, forecast and a ``z``-sigma interval."""
    t = (month_index(MONTH_COL) - month_index("SpanStart")).cast("double")
    every = Window.partitionBy()
    fit = complete_month()
    y = F.col("Value").cast("double")
    same_month = Window.partitionBy("__moy")
    base = (series.withColumn("__t", F.when(fit, t)).withColumn("__y", F.when(fit, y)).withColumn("__fit", fit)
            .withColumn("__moy", F.month(MONTH_COL))
            .withColumn("__tm", F.avg("__t").over(same_month)).withColumn("__ym", F.avg("__y").over(same_month))
            .withColumn("__n", F.count("__t").over(same_month)))
    dt, dy = F.col("__t") - F.col("__tm"), F.col("__y") - F.col("__ym")
    base = base.withColumn("__stt", F.nullif(F.sum(dt * dt).over(every), F.lit(0.0)))
    base = base.withColumn("__b", F.sum(dt * dy).over(every) / F.col("__stt"))
    effect = F.col("__ym") - F.col("__b") * F.col("__tm")
    base = base.withColumn("__a", F.avg(F.when(F.col("__fit"), effect)).over(every))
    free = F.count("__t").over(every) - F.size(F.collect_set(F.when(F.col("__fit"), F.col("__moy"))).over(every)) - 1
    error = dy - F.col("__b") * dt
    base = base.withColumn("__sigma", F.sqrt(F.sum(error * error).over(every) / F.when(free > 0, free)))
    season = base.where("__fit").select(F.col("__moy").alias("moy"), (effect - F.col("__a")).alias("Seasonal"),
                                        "__tm", "__n", "__stt").dropDuplicates(["moy"])
    lc = F.when(F.col("LastDate") == F.last_day("LastDate"), F.col("SpanEnd")).otherwise(F.add_months("SpanEnd", -1))
    head = base.select("SpanStart", "SpanEnd", "__a", "__b", "__sigma", lc.alias("__lc")).dropDuplicates(["SpanStart"])
    future = (head.select("SpanStart", "SpanEnd", "__a", "__b", "__sigma", "__lc",
                          F.explode(F.sequence(F.lit(1), F.lit(max(horizon, 1)))).alias("k"))
              .where(F.col("k") <= horizon)
              .select(F.add_months("__lc", F.col("k")).alias(MONTH_COL), "SpanStart", "SpanEnd", "__a", "__b", "__sigma")
              .where(F.col(MONTH_COL) > F.col("SpanEnd"))
              .select(MONTH_COL, "SpanStart", F.lit(None).cast("decimal(38,2)").alias("Actual"), "__a", "__b", "__sigma"))
    inside = (base.where(F.col("__fit") | (F.col(MONTH_COL) > lc))
              .select(MONTH_COL, "SpanStart", F.col("Value").alias("Actual"), "__a", "__b", "__sigma"))
    rows = inside.unionByName(future)
    rows = rows.join(season, F.month(rows[MONTH_COL]) == season["moy"], "left")
    at = (month_index(MONTH_COL) - month_index("SpanStart")).cast("double")
    trend = F.col("__a") + F.col("__b") * at
    forecast = trend + F.coalesce("Seasonal", F.lit(0.0))
    away = at - F.col("__tm")
    half = F.lit(z) * F.col("__sigma") * F.sqrt(1 + 1 / F.col("__n") + away * away / F.col("__stt"))
    return rows.select(MONTH_COL, "Actual", trend.alias("Trend"), F.col("Seasonal"), forecast.alias("Forecast"),
                       (forecast - half).alias("Lower"), (forecast + half).alias("Upper"))


def forecast_backtest(series: DataFrame, min_months: int = 24, horizon: int = 12) -> DataFrame:
    """How far the trend and the seasonal forecast would have missed, per number of months ahead.

    ``series`` is the company series. From every complete month with at least ``min_months`` complete
    ones behind it, both forecasts are fitted on the past alone and compared with what followed.
    Errors are percentages of the actual revenue.

    All fits come from running sums over the months. The seasonal slope needs the spread around the
    means of each calendar month: a month adds to it by its distance from the mean of the earlier
    ones. The forecast for a month starts from those same means as they were a year before it,
    which is the last time they changed.
    """
    t, y = (month_index(MONTH_COL) - month_index("SpanStart")).cast("double"), F.col("Value").cast("double")
    past = Window.partitionBy().orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_month = Window.partitionBy(F.pmod(month_index(MONTH_COL), F.lit(12))).orderBy("t")
    earlier = same_month.rowsBetween(Window.unboundedPreceding, -1)
    rows = series.where(complete_month()).select(MONTH_COL, t.alias("t"), y.alias("y")).select(
        "*", F.avg("t").over(earlier).alias("tm"), F.avg("y").over(earlier).alias("ym"), F.count("t").over(earlier).alias("n"))
    weight, away = F.col("n") / (F.col("n") + 1), F.col("t") - F.col("tm")
    fits = rows.select(
        F.col("t").alias("origin"), F.count("t").over(past).alias("months"),
        F.regr_slope("y", "t").over(past).alias("slope"), F.regr_intercept("y", "t").over(past).alias("level"),
        (F.sum(weight * away * (F.col("y") - F.col("ym"))).over(past)
         / F.nullif(F.sum(weight * away * away).over(past), F.lit(0.0))).alias("season_slope")).where(
        F.col("months") >= min_months)
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("Horizon"))
    compared = ahead.join(rows, F.col("t") == F.col("origin") + F.col("Horizon"))
    trend = F.col("level") + F.col("slope") * F.col("t")
    seasonal = F.col("ym") + F.col("season_slope") * away

    def error(forecast):
        return 100 * F.sum(F.abs(F.col("y") - forecast)) / F.nullif(F.sum(F.abs("y")), F.lit(0.0))

    return compared.groupBy("Horizon").agg(F.count("*").alias("Forecasts"), error(trend).alias("TrendErrorPct"),
                                           error(seasonal).alias("SeasonalErrorPct"))


def run_forecast_backtest(spark: SparkSession, data_dir: str, min_months: int = 24) -> DataFrame:
    return forecast_backtest(company_series(read_input(spark, data_dir, "sale"), "Revenue"), min_months)


def run_seasonal_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    return seasonal_forecast(company_series(read_input(spark, data_dir, "sale"), "Revenue"), horizon)
