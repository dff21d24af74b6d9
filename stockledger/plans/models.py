"""Predictive models over the loaded state, trained and applied with Spark ML.

* ``late_delivery_risk_model`` learns the probability that a receipt arrives
  after its expected date from supplier, warehouse, category, planned lead
  time and order month (logistic regression on one-hot features), trained on
  a deterministic 80% of receipts and scored on the other 20%.
* ``demand_forecast`` forecasts the next week's shipments of every stock
  position as the mean of its last complete weeks, to inform safety stock.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.operators.ledger import SHIPMENT
from stockledger.plans.state import loaded_state
from stockledger.plans.views import Tables, planned_lead_time_days, vw_receiving_performance
from stockledger.sources.extracts import RawTables

CATEGORICAL = ["supplier_name", "warehouse_code", "category", "order_month"]
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def receipt_features(t: Tables) -> DataFrame:
    """One row per dated receipt: the label (arrived late) and its features."""
    v = vw_receiving_performance(t).where(F.col("days_late").isNotNull())
    orders = t["purchase_orders"].select("po_number", "order_date")
    prods = t["products"].select("sku", "category")
    whs = t["warehouses"].select("warehouse_id", "warehouse_code")
    return (
        v.join(orders, "po_number")
        .join(prods, "sku")
        .join(whs, "warehouse_id")
        .select(
            "receiving_id",
            "po_number",
            "sku",
            "event_number",
            "supplier_name",
            "warehouse_code",
            F.coalesce("category", F.lit("(none)")).alias("category"),
            F.date_format("order_date", "MM").alias("order_month"),
            F.datediff("expected_delivery_date", "order_date").cast("double").alias("planned_lead_time_days"),
            (F.col("days_late") > 0).cast("double").alias("is_late"),
            (F.abs(F.xxhash64("receiving_id")) % HOLDOUT_BUCKETS == 0).alias("held_out"),
        )
    )


def late_delivery_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["planned_lead_time_days"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="is_late", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def score_late_delivery_risk(t: Tables) -> DataFrame:
    """Held-out receipts with the label and the learned probability of arriving late."""
    data = receipt_features(t).checkpoint()
    model = late_delivery_pipeline().fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select(
        "po_number",
        "sku",
        "event_number",
        "supplier_name",
        "warehouse_code",
        "category",
        "planned_lead_time_days",
        F.col("is_late").cast("boolean").alias("is_late"),
        vector_to_array("probability")[1].alias("late_probability"),
    )


def late_delivery_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the loaded receipts of ``source_dir`` and score the held-out fifth."""
    return score_late_delivery_risk(loaded_state(spark, source_dir))


def forecast_next_week(movements: DataFrame, window: int = 8) -> DataFrame:
    """Per position: the first week that is not complete in ``movements``, and the units it will likely ship.

    The forecast is the mean over the last ``window`` complete weeks, or over those since the
    position's first shipment; weeks without shipments count as 0.  Positions that first shipped
    in the week to forecast have no history yet and get no row.
    """
    week = F.date_trunc("week", "transaction_date").cast("date")
    after_last_day = F.date_add(F.max(F.to_date("transaction_date")), 1)
    coming = movements.agg(F.date_trunc("week", after_last_day).cast("date").alias("forecast_week"))
    shipped = (
        movements.where(F.col("transaction_type") == SHIPMENT)
        .crossJoin(F.broadcast(coming))
        .withColumn("_weeks_ago", F.datediff("forecast_week", week) / 7)
        .where(F.col("_weeks_ago") > 0)
    )
    recent = F.when(F.col("_weeks_ago") <= window, -F.col("quantity_delta").cast("bigint")).otherwise(0)
    return (
        shipped.groupBy("warehouse_code", "sku", "forecast_week")
        .agg(F.sum(recent).alias("_units"), F.least(F.max("_weeks_ago"), F.lit(window)).cast("bigint").alias("weeks_used"))
        .select("warehouse_code", "sku", "forecast_week", (F.col("_units") / F.col("weeks_used")).alias("forecast_units"), "weeks_used")
    )


def demand_forecast(spark: SparkSession, source_dir: str, window: int = 8) -> DataFrame:
    """Next-week shipped units per stock position of known warehouses and products."""
    raw = RawTables(spark, source_dir)
    movements = (
        raw["stock_movements"]
        .dropDuplicates(["movement_id"])
        .join(raw["warehouse_seed"].select("warehouse_code").distinct(), "warehouse_code", "left_semi")
        .join(raw["product_seed"].select("sku").distinct(), "sku", "left_semi")
    )
    return forecast_next_week(movements, window)
