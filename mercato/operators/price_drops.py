"""Price drops: which later offer of a product first undercuts what a user saw.

The search runs twice over the same sorted stream.  First within every product and hour,
so a hot product is spread over many tasks.  Reading an hour backwards, a stack keeps
the offers that no earlier one undercuts; a wish finds its drop there by bisection, and
the stack left at the end is all that earlier hours can need of this one.  Wishes
without a drop in their own hour then search those few offers of all later hours, once
for each distinct hour and price.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions import time_slot
from mercato.operators.market import HOUR, LIKE, PURCHASE, WISH
from mercato.session import materialize, work_dir

# A wish has ``wished``; its drop, if found, is in the last three fields.  Offers come back without them.
POINTS = "product_id string, part long, at long, price double, seller_id string, wished boolean, user_id string"
FOUND = POINTS + ", drop_at long, drop_price double, drop_seller string"


def _search_backwards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer wishes from points sorted by product, part and falling time, wishes first."""
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[f.split()[1]]) for f in FOUND.split(", ")])
    group, prices, offers = None, [], []  # prices rise towards the earliest offer
    for batch in batches:
        out: list[tuple] = []
        for point in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            product, part, at, price, seller, wished, _ = point
            if (product, part) != group:
                out += offers
                group, prices, offers = (product, part), [], []
            if wished:
                i = bisect_left(prices, price) - 1
                out.append(point + ((offers[i][2], prices[i], offers[i][4]) if i >= 0 else (None, None, None)))
                continue
            while prices and prices[-1] >= price:
                prices.pop()
                offers.pop()
            prices.append(price)
            offers.append((product, part, at, price, seller, False, None, None, None, None))
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
    if offers:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*offers, strict=True), schema, strict=True)], schema=schema)


def _first_cheaper(points: DataFrame) -> DataFrame:
    """Every wish with the first later, cheaper offer of its part, and the offers other parts may need."""
    ordered = points.repartition("product_id", "part").sortWithinPartitions("product_id", "part", F.desc("at"), F.desc("wished"))
    return ordered.mapInArrow(_search_backwards, FOUND)


def price_drop_alerts(events: DataFrame) -> DataFrame:
    """Users and the products they liked or wanted that were later offered for less.

    ``(user_id, product_id, wished_at, wished_price, dropped_at, new_price, seller_id)``.
    A user's latest priced like or wish counts (the lowest price of that moment), and the
    first later offer below it in anyone's event.  Users who bought the product
    from then until the drop are left out.  Repeated events change nothing.
    """
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    priced = known.where(F.col("price").isNotNull() & ~F.isnan("price")).withColumn("at", F.unix_micros("ts"))
    part = time_slot("ts", HOUR).cast("long").alias("part")
    cheapest = F.min(F.struct("price", F.col("seller_id").isNull().alias("unnamed"), "seller_id"))
    offers = priced.groupBy("product_id", part, "at").agg(cheapest.alias("offer")).select(
        "product_id", "part", "at", "offer.price", "offer.seller_id", F.lit(False).alias("wished"), F.lit(None).cast("string").alias("user_id")
    )
    latest = F.max(F.struct("at", (-F.col("price")).alias("saved"), part))
    wishes = priced.where(F.col("action_type").isin(LIKE, WISH)).groupBy("product_id", "user_id").agg(latest.alias("wish")).select(
        "product_id", "wish.part", "wish.at", (-F.col("wish.saved")).alias("price"), F.lit(None).cast("string").alias("seller_id"),
        F.lit(True).alias("wished"), "user_id",
    )
    within = materialize(_first_cheaper(offers.unionByName(wishes)), f"{work_dir(events.sparkSession, 'price_drops')}/within_hours")

    open_wishes = within.where("wished and drop_at is null").drop("drop_at", "drop_price", "drop_seller")
    hour_end = (F.col("part") + 1) * (HOUR * 1_000_000) - 1
    asked = open_wishes.select("product_id", hour_end.alias("at"), "price").distinct().select(
        "product_id", "at", "price", F.lit(None).cast("string").alias("seller_id"), F.lit(True).alias("wished"), F.lit(None).cast("string").alias("user_id")
    )
    left = within.where("not wished").select(*asked.columns)
    whole = left.unionByName(asked).withColumn("part", F.lit(0).cast("long")).select(*open_wishes.columns)
    answers = _first_cheaper(whole).where("wished and drop_at is not null").select(
        "product_id", F.col("at").alias("hour_end"), "price", "drop_at", "drop_price", "drop_seller"
    )
    later = open_wishes.withColumn("hour_end", hour_end).join(answers, ["product_id", "hour_end", "price"]).drop("hour_end")
    drops = within.where("wished and drop_at is not null").unionByName(later).select(
        "user_id", "product_id", F.timestamp_micros("at").alias("wished_at"), F.col("price").alias("wished_price"),
        F.timestamp_micros("drop_at").alias("dropped_at"), F.col("drop_price").alias("new_price"), F.col("drop_seller").alias("seller_id"),
    )
    bought = known.where(F.col("action_type") == PURCHASE).select(F.col("user_id").alias("buyer"), F.col("product_id").alias("bought"), "ts").distinct()
    first = (F.col("user_id") == F.col("buyer")) & (F.col("product_id") == F.col("bought")) & F.col("ts").between(F.col("wished_at"), F.col("dropped_at"))
    return drops.join(bought, first, "left_anti")
