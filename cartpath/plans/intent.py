"""How likely a viewed product is to be in the order that follows."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpath.config import PurchaseParams
from cartpath.functions.columns import days_between
from cartpath.operators.relational import join_back
from cartpath.plans.views import product_views, valid_order_sessions
from cartpath.sources.tables import StoredTable, materialize

FEATURES = ("seen_again", "seen_often", "more_views", "more_sessions", "in_last_session", "rivals", "recency")
FOLDS = 5


def views_before_orders(order_sessions: DataFrame, page_views: DataFrame, app_events: DataFrame, p: PurchaseParams = PurchaseParams()) -> DataFrame:
    """Web and app product views of each valid order's sessions from before the day of the order. Copies of log rows count once."""
    links = valid_order_sessions(order_sessions, p).where(F.col("session_dt") < F.col("order_date"))
    views = product_views(page_views.distinct(), app_events.distinct(), p).select("session_id", F.col("product_id").alias("viewed_product_id"))
    return links.select("order_id", "order_date", "session_id", "session_dt").distinct().join(views, "session_id")


def viewed_products(views: DataFrame) -> DataFrame:
    """A row for each order and product in ``views_before_orders``, with what the views tell about it. Nothing bought enters."""
    products = materialize(
        views.groupBy("order_id", "viewed_product_id").agg(
            F.count(F.lit(1)).alias("views"), F.count_distinct("session_id").alias("sessions"), F.min(days_between("session_dt", "order_date")).alias("days")
        ),
        "viewed_products",
    )
    orders = products.groupBy("order_id").agg(F.struct(F.count(F.lit(1)).alias("products"), F.min("days").alias("days")).alias("order"))
    return join_back(products, orders, ["order_id"], "order").select(
        "order_id",
        "viewed_product_id",
        (F.col("views") > 1).cast("double").alias("seen_again"),
        (F.col("views") > 2).cast("double").alias("seen_often"),
        F.log1p("views").alias("more_views"),
        F.log1p("sessions").alias("more_sessions"),
        (F.col("days") == F.col("order.days")).cast("double").alias("in_last_session"),
        F.log1p("order.products").alias("rivals"),
        F.log1p("days").alias("recency"),
    )


def with_bought(products: DataFrame, items: DataFrame) -> DataFrame:
    """``products`` with ``bought``, 1 where the order has a line of the product."""
    bought = items.select(F.col("order_id").cast("bigint").alias("order_id"), F.col("product_id").alias("viewed_product_id"), F.lit(1).alias("bought"))
    return products.join(bought.distinct(), ["order_id", "viewed_product_id"], "left").fillna(0, ["bought"])


def fit(rows: DataFrame) -> PipelineModel:
    """A logistic regression of ``bought``."""
    model = LogisticRegression(labelCol="bought", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), model]).fit(rows)


def scored(model: PipelineModel, products: DataFrame) -> DataFrame:
    """``products`` with ``score``, the chance from 0 to 1 that the order includes the product."""
    return model.transform(products).withColumn("score", vector_to_array("probability")[1]).select(*products.columns, "score")


def purchase_intent_scores(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``bought``, ``fold`` and ``score`` of each viewed product, scored by a model that was fitted without its fold.

    Orders are dealt to folds by a hash of their id. A fold that holds all orders there are has nothing to learn from and gets NULL scores.
    """
    rows = materialize(rows.withColumn("fold", F.pmod(F.xxhash64("order_id"), F.lit(folds)).cast("int")), "products_by_fold")
    parts = []
    for fold in range(folds):
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        parts.append(own.withColumn("score", F.lit(None).cast("double")) if others.isEmpty() else scored(fit(others), own))
    return reduce(DataFrame.unionByName, parts).select("order_id", "viewed_product_id", "bought", "fold", "score")


def save_model(model: PipelineModel, spark: SparkSession, source: str) -> None:
    """Store ``model``, fitted on the tables at ``source``, as the current one for scoring later views."""
    table = StoredTable(spark, "purchase_intent_model", source)
    version = table.new_version()
    model.save(version)
    table.publish(version, T.StructType())


def load_model(spark: SparkSession, source: str) -> PipelineModel:
    """The current model for ``source``."""
    version = StoredTable(spark, "purchase_intent_model", source).current()
    if version is None:
        raise LookupError(f"no model fitted on {source}")
    return PipelineModel.load(version)
