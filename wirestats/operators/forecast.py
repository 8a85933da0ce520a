"""Daily connection forecasts per driver.

The history is first reduced to one total per driver and day (a partial
aggregate), so each driver's series has one row per day; the model is then
fitted per driver with ``applyInPandas`` on that bounded series: a least
squares fit of a linear trend plus day-of-week effects.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestats.functions.dates import as_date, date_lit

FORECAST_SCHEMA = "d string, day date, forecast double, lower double, upper double"

# Ship this module's functions to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _design(days: np.ndarray, origin: int) -> np.ndarray:
    t = (days - origin).astype(float)
    dow = np.mod(days + 3, 7)  # day number 0 (1970-01-01) was a Thursday
    cols = [np.ones_like(t), t]
    for k in range(1, 7):
        cols.append((dow == k).astype(float))
    return np.column_stack(cols)


def fit_and_forecast(series: pd.DataFrame, last: int, horizon: int = 14) -> pd.DataFrame:
    """Forecast ``horizon`` days after day number ``last`` for one driver; days without a total had none."""
    d = series["d"].iloc[0]
    days = np.array([(x - dt.date(1970, 1, 1)).days for x in series["day"]])
    order = np.argsort(days)
    days, y = days[order], series["connections"].to_numpy(dtype=float)[order]
    full = np.arange(days.min(), last + 1)
    values = pd.Series(y, index=days).reindex(full, fill_value=0.0).to_numpy()
    X = _design(full, full[0])
    coef, *_ = np.linalg.lstsq(X, values, rcond=None)
    resid = values - X @ coef
    sigma = float(np.sqrt(np.mean(resid ** 2))) if len(resid) else 0.0
    future = np.arange(full[-1] + 1, full[-1] + 1 + horizon)
    pred = np.maximum(_design(future, full[0]) @ coef, 0.0)
    return pd.DataFrame({
        "d": d,
        "day": [dt.date(1970, 1, 1) + dt.timedelta(days=int(x)) for x in future],
        "forecast": pred,
        "lower": np.maximum(pred - 1.96 * sigma, 0.0),
        "upper": pred + 1.96 * sigma,
    })


def forecast_daily(daily: DataFrame, as_of, horizon: int = 14) -> DataFrame:
    """``daily`` holds (d, day, connections); forecasts the ``horizon`` days from ``as_of`` on.

    All drivers share these days.  Later rows, which only wrong clocks give, are left out.
    """
    last = (as_date(as_of) - dt.date(1970, 1, 1)).days - 1
    return (daily.where(F.col("day") < date_lit(as_of)).groupBy("d")
            .applyInPandas(lambda pdf: fit_and_forecast(pdf, last, horizon), FORECAST_SCHEMA))


def daily_series(latest_history: DataFrame, fresh_rollup: DataFrame) -> DataFrame:
    """Connections per (d, day): loaded days from the history, later days
    from freshly rolled-up reports."""
    hist = (latest_history.withColumn("day", F.make_date("year", "month", "day"))
            .groupBy("d", "day").agg(F.sum("c").alias("connections")))
    loaded_days = hist.select("day").distinct()
    new = (fresh_rollup.withColumn("day", F.make_date("year", "month", "day"))
           .join(loaded_days, on="day", how="left_anti")
           .groupBy("d", "day").agg(F.sum("c").alias("connections")))
    return hist.unionByName(new).withColumn("connections", F.col("connections").cast("double"))
