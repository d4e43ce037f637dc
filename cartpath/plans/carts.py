"""Carts that were left behind, and products that are bought in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpath.operators.relational import join_back
from cartpath.plans.visitors import VISITOR_IDENTITY_GROUPS_SQL, visitor_identity_groups
from cartpath.sources.tables import run_folder, save_at


def abandoned_carts(sessions: DataFrame) -> DataFrame:
    """People with a cart that no checkout followed, on the same day or later and on any of their browsers.

    Browsers that share accounts are one person, named by the smallest of them. Sessions are counted by
    person and day first, so what is put in order for one person has a row for each day. Sessions without a browser are left out.
    """
    people = visitor_identity_groups(sessions).select("visitor_id", "group_id")
    rows = sessions.where(F.col("visitor_id").isNotNull()).join(people, "visitor_id", "left")
    cart, bought = F.when(F.col("cart_add") > 0, F.col("session_id")), F.col("checkout_order_confirmation") > 0
    days = rows.groupBy(F.coalesce("group_id", "visitor_id").alias("person_id"), "dt").agg(
        F.max(F.when(bought, F.col("dt"))).alias("checkout"),
        F.count_distinct(cart).alias("carts"),
        F.max(cart).alias("session_id"),
        F.max(F.when(F.col("user_id").isNotNull(), F.struct("dt", "session_id", "user_id"))).alias("account"),
    )
    last_checkout = F.max("checkout").over(Window.partitionBy("person_id"))
    days = days.withColumn("open", (F.col("carts") > 0) & (last_checkout.isNull() | (F.col("dt") > last_checkout)))
    found = days.groupBy("person_id").agg(
        F.max("account").alias("account"),
        F.sum(F.when(F.col("open"), F.col("carts"))).alias("open_carts"),
        F.max(F.when(F.col("open"), F.struct("dt", "session_id"))).alias("last"),
    )
    return found.where(F.col("last").isNotNull()).select(
        "person_id", "account.user_id", "open_carts", F.col("last.session_id").alias("last_session_id"), F.col("last.dt").alias("last_dt")
    )


def bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Sets of two or more products that at least ``min_orders`` orders hold, with how far that is beyond chance.

    Sets grow by one product at a time. Two sets that an order holds and that differ in their last product only
    make the next larger one, so just frequent sets are ever extended. ``lift`` is the share of orders with the set over the product
    of its members' shares. Lines without a product are left out. Every part of a set is a set of its own, so large orders
    that repeat as a whole give very many rows.
    """
    folder = run_folder(lines.sparkSession, "bought_together")
    baskets = save_at(lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct(), f"{folder}/baskets")
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    common = baskets.groupBy("product_id").agg((F.count(F.lit(1)) / F.lit(orders)).alias("share")).where(F.col("share") * orders > min_orders - 0.5)
    held = join_back(baskets, common, ["product_id"], "share").select(
        "order_id", F.array().cast("array<bigint>").alias("others"), F.lit(1.0).alias("chance"), F.col("product_id").alias("last"), "share"
    )
    found, size = [], 1
    while not found or not found[-1].isEmpty():
        size += 1
        held = save_at(held, f"{folder}/held-{size}")
        larger = held.select("order_id", "others", F.col("last").alias("next"), F.col("share").alias("next_share"))
        sets = held.join(larger, ["order_id", "others"]).where(F.col("last") < F.col("next")).select(
            "order_id",
            F.concat("others", F.array("last")).alias("others"),
            (F.col("chance") * F.col("share")).alias("chance"),
            F.col("next").alias("last"),
            F.col("next_share").alias("share"),
        )
        sets = save_at(sets, f"{folder}/sets-{size}")
        counts = sets.groupBy("others", "last").agg(F.count(F.lit(1)).alias("orders"), F.max(F.col("chance") * F.col("share")).alias("chance"))
        found.append(save_at(counts.where(F.col("orders") >= min_orders), f"{folder}/found-{size}"))
        held = join_back(sets, found[-1], ["others", "last"], "orders").drop("orders")
    lift = F.col("orders") / F.lit(orders) / F.col("chance")
    return reduce(DataFrame.unionByName, found).select(F.concat("others", F.array("last")).alias("products"), "orders", lift.alias("lift"))


ABANDONED_CARTS_SQL = f"""
WITH people AS ({VISITOR_IDENTITY_GROUPS_SQL}),
sessions AS (
  SELECT COALESCE(p.group_id, s.visitor_id) AS person_id, s.* FROM web_sessions s LEFT JOIN people p ON p.visitor_id = s.visitor_id
), open AS (
  SELECT * FROM sessions s WHERE cart_add > 0 AND NOT EXISTS (
    SELECT 1 FROM sessions c WHERE c.person_id = s.person_id AND c.checkout_order_confirmation > 0 AND c.dt >= s.dt)
), accounts AS (
  SELECT person_id, arg_max(user_id, (dt, session_id)) AS user_id FROM sessions WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT o.person_id, ANY_VALUE(a.user_id) AS user_id, COUNT(DISTINCT o.session_id) AS open_carts,
       arg_max(o.session_id, (o.dt, o.session_id)) AS last_session_id, MAX(o.dt) AS last_dt
FROM open o LEFT JOIN accounts a ON a.person_id = o.person_id GROUP BY 1
"""

#: Lists every set that an order holds, so it suits small orders only.
BOUGHT_TOGETHER_SQL = """
WITH RECURSIVE baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE status IN (0, 1, 2, 3, 4, 5, 20, 99) AND is_replacement_order = 0 AND product_id IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM gift_card_orders)
), sets AS (
  SELECT order_id, [product_id] AS products FROM baskets
  UNION ALL
  SELECT s.order_id, list_append(s.products, b.product_id) FROM sets s JOIN baskets b ON b.order_id = s.order_id AND b.product_id > s.products[-1]
), counts AS (SELECT products, COUNT(*) AS orders FROM sets GROUP BY 1),
total AS (SELECT COUNT(DISTINCT order_id) AS n FROM baskets),
members AS (SELECT products, orders, UNNEST(products) AS product_id FROM counts WHERE orders >= 3 AND len(products) > 1)
SELECT m.products, ANY_VALUE(m.orders) AS orders, ANY_VALUE(m.orders) / ANY_VALUE(t.n) / PRODUCT(c.orders / t.n) AS lift
FROM members m JOIN counts c ON c.products = [m.product_id] CROSS JOIN total t GROUP BY 1
"""
