"""Models over order features: low-review risk, transit time and RFM segments.

Features are assembled with DataFrame joins and aggregations; training and
scoring use Spark ML estimators, which fit on the distributed data (no sample is
pulled to the driver). Orders whose id ends in hex 0-b train, c-f test.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.facts import latest_lines, latest_orders
from starweave.operators.reduce import latest_per_key
from starweave.operators.rollups import payment_rollup, review_rollup
from starweave.specs import CALENDAR_END, CALENDAR_START

log = logging.getLogger(__name__)

TEST_SUFFIXES = ("c", "d", "e", "f")
#: Training orders on which the weight of the transit model's trees is settled.
TUNING_SUFFIXES = ("9", "a", "b")
TREE_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
SEED = 7


def is_test(order_id: str = "order_id"):
    return F.lower(F.substring(F.col(order_id), -1, 1)).isin(*TEST_SUFFIXES)


def _of_first_line(column: str) -> Column:
    """The value on the lowest line number that has one."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("order_item_id")))


def _order_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: lines, total price, freight, weight and category count."""
    lines = latest_lines(items)
    prod = latest_per_key(
        products.select("product_id", "product_category_name", "product_weight_g", "file_date"), ["product_id"]
    )
    j = lines.join(prod.drop("file_date"), "product_id", "left")
    return j.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"),
        F.sum("product_weight_g").cast("double").alias("total_weight"),
        F.count_distinct("seller_id").alias("n_sellers"),
        _of_first_line("seller_id").alias("seller_id"),
        _of_first_line("product_category_name").alias("category"),
    )


def _states(customers: DataFrame, sellers: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = latest_per_key(customers.select("customer_id", "customer_state", "file_date"), ["customer_id"]).select(
        "customer_id", "customer_state"
    )
    s = latest_per_key(sellers.select("seller_id", "seller_state", "file_date"), ["seller_id"]).select(
        "seller_id", "seller_state"
    )
    return c, s


def _categorical_stages(cols: list[str]):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols], handleInvalid="keep")
    return [*idx, enc], [f"{c}_oh" for c in cols]


def review_risk_features(orders, items, payments, reviews, products, customers, sellers) -> DataFrame:
    """One row per order with a review score: label ``low`` and features known at delivery."""
    o = latest_orders(orders)
    rev = review_rollup(reviews).where(F.col("review_score").isNotNull())
    pay = payment_rollup(payments).drop("payments")
    c, s = _states(customers, sellers)
    x = o.join(rev, "order_id").join(_order_lines(items, products), "order_id", "left").join(pay, "order_id", "left")
    x = x.join(c, "customer_id", "left").join(s, "seller_id", "left")
    lateness = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    transit = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp"))
    return x.select(
        "order_id",
        (F.col("review_score") <= 2).cast("double").alias("low"),
        lateness.cast("double").alias("lateness"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("undelivered"),
        transit.cast("double").alias("transit"),
        F.lower(F.trim(F.coalesce("order_status", F.lit("unknown")))).alias("status"),
        F.col("total_price"),
        F.col("total_freight"),
        F.col("n_lines").cast("double"),
        F.col("n_sellers").cast("double"),
        F.col("payment_installments").cast("double").alias("installments"),
        F.coalesce("payment_type", F.lit("none")).alias("payment_type"),
        F.coalesce("category", F.lit("none")).alias("category"),
        F.coalesce("customer_state", F.lit("none")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("none")).alias("seller_state"),
    )


def train_review_risk(features: DataFrame) -> tuple[DataFrame, float]:
    """Fit on train orders, score test orders: (order_id, p_low) and the test ROC AUC."""
    numeric = ["lateness", "undelivered", "transit", "total_price", "total_freight", "n_lines", "n_sellers", "installments"]
    imputed = [f"{c}_i" for c in numeric]
    cat_stages, cat_cols = _categorical_stages(["status", "payment_type", "category", "customer_state", "seller_state"])
    late_flag = features.withColumn("late_pos", F.greatest(F.coalesce("lateness", F.lit(0.0)), F.lit(0.0)))
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        *cat_stages,
        VectorAssembler(inputCols=[*imputed, "late_pos", *cat_cols], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="low", maxIter=100, regParam=0.01),
    ]
    train = late_flag.where(~is_test())
    test = late_flag.where(is_test())
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    out = scored.select("order_id", "low", vector_to_array("probability")[1].alias("p_low"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="low", numBins=0).evaluate(out)
    log.info("review risk model: test ROC AUC %.4f", auc)
    return out.select("order_id", "p_low"), auc


def transit_features(orders, items, products, customers, sellers) -> DataFrame:
    """Delivered orders with transit days and features known at purchase."""
    o = latest_orders(orders)
    purchase = F.to_date("order_purchase_timestamp")
    kept = o.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & purchase.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    )
    c, s = _states(customers, sellers)
    x = kept.join(_order_lines(items, products), "order_id", "left").join(c, "customer_id", "left").join(s, "seller_id", "left")
    return x.select(
        "order_id",
        F.datediff(F.to_date("order_delivered_customer_date"), purchase).cast("double").alias("target"),
        F.month(purchase).cast("double").alias("month"),
        F.weekday(purchase).cast("double").alias("weekday"),
        "total_price",
        "total_freight",
        "total_weight",
        F.col("n_lines").cast("double"),
        F.coalesce("customer_state", F.lit("none")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("none")).alias("seller_state"),
    )


def train_transit(features: DataFrame) -> tuple[DataFrame, float]:
    """Predict an order's transit days: (order_id, predicted_days) and the test MAE.

    A gradient-boosted model learns how far an order's days lie from the median of its
    customer's state. How much of that is added to the median is settled on training
    orders that the trees have not seen, so a model from few orders stays near the median.
    """
    train = features.where(~is_test())
    medians = train.groupBy("customer_state").agg(F.median("target").alias("typical"))
    overall = train.agg(F.median("target")).first()[0]
    rows = features.join(medians, "customer_state", "left").withColumn("typical", F.coalesce("typical", F.lit(overall)))
    rows = rows.withColumn("beyond", F.col("target") - F.col("typical"))
    numeric = ["month", "weekday", "total_price", "total_freight", "total_weight", "n_lines"]
    imputed = [f"{c}_i" for c in numeric]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("customer_state", "seller_state")]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        *idx,
        VectorAssembler(inputCols=[*imputed, "customer_state_ix", "seller_state_ix"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="beyond", lossType="absolute", maxIter=60, maxDepth=5, maxBins=128, seed=SEED),
    ]
    unseen = F.lower(F.substring("order_id", -1, 1)).isin(*TUNING_SUFFIXES)
    scored = Pipeline(stages=stages).fit(rows.where(~is_test() & ~unseen)).transform(rows)
    errors = [F.avg(F.abs(F.col("beyond") - w * F.col("prediction"))) for w in TREE_WEIGHTS]
    found = [e if e is not None else 0.0 for e in scored.where(unseen).agg(*errors).first()]
    weight = TREE_WEIGHTS[found.index(min(found))]
    test = scored.where(is_test()).select("order_id", "target", (F.col("typical") + weight * F.col("prediction")).alias("predicted_days"))
    mae = test.agg(F.avg(F.abs(F.col("predicted_days") - F.col("target")))).first()[0]
    log.info("transit model: test MAE %.4f, weight of the trees %.2f", mae or 0.0, weight)
    return test.select("order_id", "predicted_days"), float(mae or 0.0)


def rfm_features(orders, items, payments) -> DataFrame:
    """Per customer: days since the last order, orders, and money paid.

    An order without payments counts with the price of its lines.
    """
    o = latest_orders(orders).select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchased"))
    spend = latest_lines(items).groupBy("order_id").agg(F.sum("price").cast("double").alias("spend"))
    paid = payment_rollup(payments).select("order_id", F.col("payment_value").cast("double").alias("paid"))
    per = o.join(spend, "order_id", "left").join(paid, "order_id", "left").groupBy("customer_id").agg(
        F.max("purchased").alias("last_purchase"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.coalesce(F.sum(F.coalesce("paid", "spend")), F.lit(0.0)).alias("monetary"),
    )
    ref = per.agg(F.max("last_purchase")).first()[0]
    return per.select(
        "customer_id",
        F.datediff(F.lit(ref), "last_purchase").cast("double").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_segments(features: DataFrame, k: int = 4) -> DataFrame:
    """K-means segments over standardised log-scaled recency, frequency and money."""
    x = features.select(
        "*",
        F.log1p(F.coalesce("recency_days", F.lit(0.0))).alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p("monetary").alias("_m"),
    )
    stages = [
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
    ]
    model = Pipeline(stages=stages).fit(x)
    return model.transform(x).select("customer_id", "recency_days", "frequency", "monetary", "segment")
