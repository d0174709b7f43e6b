"""Forecasting jobs over a folder of the shop's tables: who will lapse, and who will buy how much.

Each job makes two forecasts with the same method: one as of a period before the latest sale, whose
outcome is known and shows how far to trust it, and one as of now. Each is fitted on customers one
period earlier.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import churn, forecasting, metrics
from tillroll.operators.features import reference_date
from tillroll.plans.cleaning import clean_lines
from tillroll.reporting import report
from tillroll.session import materialize, table_home

CHURN_COLUMNS = ["as_of", "customer_id", "recency", "frequency", "monetary", "lapsed", "lapse_probability"]
VALUE_COLUMNS = ["as_of", "customer_id", "orders", "spend", "expected_orders", "expected_spend"]

#: Orders of the typical size that count beside a customer's own.
PRIOR_ORDERS = 3


def _snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[datetime]]:
    """Customers two periods ago, one period ago and now, and these three dates. Without lines there are no dates."""
    lines = clean_lines(spark, data_dir)
    now = reference_date(lines).first()["anchor"]
    dates = [now - timedelta(days=forecasting.PERIOD_DAYS * back) for back in (2, 1, 0)] if now else []
    return materialize(forecasting.customer_snapshots(lines, dates or [datetime.min.replace(year=1900)])), dates


def _as_of(snapshots: DataFrame, date: datetime) -> DataFrame:
    return snapshots.where(F.col("as_of") == F.lit(str(date)).cast("timestamp_ntz"))


def _two_forecasts(snapshots: DataFrame, dates: list[datetime], forecast) -> DataFrame:
    """``forecast(earlier, customers, current)`` for the past and the current date, side by side; the current outcome is unknown."""
    pairs = list(zip(dates, dates[1:]))
    with ThreadPoolExecutor(max_workers=2) as pool:
        past, now = pool.map(lambda p: forecast(_as_of(snapshots, p[0]), _as_of(snapshots, p[1]), p[1] == dates[-1]), pairs)
    return materialize(past.unionByName(now))


def forecast_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each active customer is to buy nothing in the next 91 days.

    Reports accuracy, F1 and ROC AUC of the past forecast, and saves the model that scores the current
    customers. The probability is null where the customers to learn from all had the same outcome.
    """
    snapshots, dates = _snapshots(spark, data_dir)
    active = forecasting.active_customers(snapshots)
    if not dates:
        return active.withColumn("lapse_probability", F.lit(None).cast("double")).select(*CHURN_COLUMNS).limit(0)

    def forecast(earlier: DataFrame, customers: DataFrame, current: bool) -> DataFrame:
        outcome = {r["lapsed"]: r["count"] for r in earlier.groupBy("lapsed").count().collect()}
        if current:
            customers = customers.withColumn("lapsed", F.lit(None).cast("int"))
        if len(outcome) < 2:
            return customers.withColumn("lapse_probability", F.lit(None).cast("double")).select(*CHURN_COLUMNS)
        model = churn.fit_churn_model(earlier, forecasting.KNOWN, "lapsed", rows=sum(outcome.values()))
        if current:
            churn.save_model(model, f"{table_home(spark, data_dir, 'forecasts')}/churn_model")
        scored = churn.churn_probability(model, customers, forecasting.KNOWN)
        return scored.withColumnRenamed("probability", "lapse_probability").select(*CHURN_COLUMNS)

    found = _two_forecasts(active, dates, forecast)
    told = _as_of(found, dates[1]).where(F.col("lapse_probability").isNotNull())
    report("past churn forecast", metrics.churn_metrics(told.withColumn("prediction", (F.col("lapse_probability") > 0.5).cast("int")),
                                                        "lapsed", score="lapse_probability"))
    return found


def _logged(customers: DataFrame) -> DataFrame:
    """With the vector of everything known of a customer, on log scales: effects multiply."""
    logs = [F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in forecasting.KNOWN]
    return VectorAssembler(inputCols=[f"log_{c}" for c in forecasting.KNOWN], outputCol="known").transform(customers.select("*", *logs))


def _fit_orders(earlier: DataFrame) -> GeneralizedLinearRegressionModel:
    """Log-linear regression with variance in proportion to the mean; its forecasts are above 0 and add up as the orders do."""
    return GeneralizedLinearRegression(family="poisson", link="log", featuresCol="known", labelCol="orders", predictionCol="expected_orders",
                                       regParam=0.01, maxIter=50).fit(earlier)


def _spend_per_order(typical: float) -> Column:
    """A customer's own mean spend per order, drawn towards the typical one as if ``PRIOR_ORDERS`` more had cost that."""
    return (F.col("monetary") + typical * PRIOR_ORDERS) / (F.col("frequency") + PRIOR_ORDERS)


def forecast_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spend to expect from each customer in the next 91 days.

    Expected spend is expected orders times the customer's usual order. Reports how far the past
    forecast was off in all and by customer, and saves the model that forecasts the current
    customers. A forecast is null where there was nobody to learn from, and 0 where none of them
    came back.
    """
    snapshots, dates = _snapshots(spark, data_dir)
    customers = snapshots.withColumnsRenamed({"next_orders": "orders", "next_spend": "spend"})
    if not dates:
        return customers.withColumns({c: F.lit(None).cast("double") for c in VALUE_COLUMNS[-2:]}).select(*VALUE_COLUMNS).limit(0)

    def forecast(earlier: DataFrame, scored: DataFrame, current: bool) -> DataFrame:
        earlier, scored = _logged(earlier), _logged(scored)
        known = earlier.agg(F.count(F.lit(1)).alias("n"), F.sum("orders").alias("orders"),
                            F.try_divide(F.sum("monetary"), F.sum("frequency")).alias("typical")).first()
        if current:
            scored = scored.withColumns({"orders": F.lit(None).cast("long"), "spend": F.lit(None).cast("double")})
        if known["orders"]:
            model = _fit_orders(earlier)
            if current:
                home = table_home(spark, data_dir, "forecasts")
                model.write().overwrite().save(f"{home}/orders_model")
                spark.createDataFrame([(known["typical"],)], "spend_per_order double").write.mode("overwrite").parquet(f"{home}/typical_order")
            scored = model.transform(scored)
        else:
            scored = scored.withColumn("expected_orders", F.lit(0.0 if known["n"] else None).cast("double"))
        spend = F.col("expected_orders") * _spend_per_order(known["typical"] or 0.0)
        return scored.withColumn("expected_spend", spend).select(*VALUE_COLUMNS)

    found = _two_forecasts(customers, dates, forecast)
    off = [f(c) for c in ("orders", "spend") for f in (
        lambda c: F.sum(c).alias(c), lambda c: F.sum(f"expected_{c}").alias(f"expected_{c}"),
        lambda c: F.avg(F.abs(F.col(c) - F.col(f"expected_{c}"))).alias(f"{c}_off_by_customer"))]
    report("past value forecast", _as_of(found, dates[1]).agg(*off))
    return found
