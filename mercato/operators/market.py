"""Reports on buyers, products and sellers over the stored events."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mercato.functions import slot_start, time_slot, utc_date
from mercato.schema import EVENT_COLUMNS

LIKE, WISH, PURCHASE = "AIME", "VOUT", "ACHAT"
HOUR = 3600


def seller_daily_sales(events: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per UTC day and seller: ``(day, seller_id, sales, buyers, revenue)``.

    Rows that agree in all event fields are one event delivered again.
    """
    sales = events.where((F.col("action_type") == PURCHASE) & F.col("ts").isNotNull() & F.col("seller_id").isNotNull())
    once = sales.select(*EVENT_COLUMNS).distinct().withColumn("day", utc_date("ts"))
    return once.groupBy("day", "seller_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Users who liked, then wanted, then bought each product, and the mean time from like to purchase.

    The wish is the first at or after the first like, the purchase the first
    at or after that wish.  Every step is one aggregation that keeps a single
    time per user and product, however often they act.
    """
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    pair = ["product_id", "user_id"]

    def first_after(step: DataFrame, before: str, action: str, name: str) -> DataFrame:
        """The users of ``step`` who did ``action`` at or after the time ``before``, and when first."""
        done = known.where(F.col("action_type") == action).select(*pair, "ts").join(step, pair).where(F.col("ts") >= F.col(before))
        return done.groupBy(*pair).agg(F.min("liked").alias("liked"), F.min("ts").alias(name))

    likers = known.where(F.col("action_type") == LIKE).groupBy(*pair).agg(F.min("ts").alias("liked"))
    wanters = first_after(likers, "liked", WISH, "wanted")
    buyers = first_after(wanters, "wanted", PURCHASE, "bought")
    steps = likers.unionByName(wanters.drop("liked"), True).unionByName(
        buyers.select("product_id", (F.unix_micros("bought") - F.unix_micros("liked")).alias("took")), True
    )
    return steps.groupBy("product_id").agg(
        F.count("liked").alias("likers"), F.count("wanted").alias("wanters"), F.count("took").alias("buyers"),
        (F.avg("took") / 1_000_000).alias("mean_seconds"),
    )


def trending_products(events: DataFrame, most: int = 10) -> DataFrame:
    """The products whose number of users rose most over the hour before, per UTC hour.

    ``(hour_start, rank, product_id, users, rise)``.  Each count is filed
    under its own hour and the next, so the comparison needs no join.
    """
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    visits = known.select(time_slot("ts", HOUR).alias("hour"), "product_id", "user_id").distinct()
    users = visits.groupBy("hour", "product_id").agg(F.count(F.lit(1)).alias("n"))
    filed = users.select("product_id", F.inline(F.array(
        F.struct("hour", F.col("n").alias("users"), F.col("n").alias("rise")),
        F.struct((F.col("hour") + 1).alias("hour"), F.lit(0).cast("long").alias("users"), (-F.col("n")).alias("rise")),
    )))
    rises = filed.groupBy("hour", "product_id").agg(F.sum("users").alias("users"), F.sum("rise").alias("rise"))
    order = Window.partitionBy("hour").orderBy(F.desc("rise"), "product_id")
    ranked = rises.where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(slot_start("hour", HOUR).alias("hour_start"), "rank", "product_id", "users", "rise")


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per user: ``(user_id, session_start, session_end, events, products, bought)``.

    A gap of ``gap_minutes`` or more between a user's events starts a visit.
    Visits are first built within each hour, so a hot user's events are sorted
    in many tasks; only the few pieces per hour are put in order by user.
    """
    gap = gap_minutes * 60_000_000
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    moments = known.groupBy("user_id", time_slot("ts", HOUR).alias("hour"), "ts", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.coalesce(F.col("action_type") == PURCHASE, F.lit(False))).alias("bought")
    )

    def start_after_pause(order: WindowSpec, start: str, end: str) -> Column:
        """The row's start if it comes after a pause, else null."""
        pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
        return F.when(F.coalesce(pause >= gap, F.lit(True)), F.col(start))

    piece = ["user_id", "hour", "piece"]
    within = Window.partitionBy("user_id", "hour").orderBy("ts")
    begun = moments.withColumn("begins", start_after_pause(within, "ts", "ts"))
    touched = begun.withColumn("piece", F.max("begins").over(within)).groupBy(*piece, "product_id").agg(
        F.max("ts").alias("end"), F.sum("n").alias("n"), F.max("bought").alias("bought")
    )
    across = Window.partitionBy("user_id").orderBy("piece")
    pieces = touched.groupBy(*piece).agg(F.max("end").alias("end"))
    pieces = pieces.withColumn("begins", start_after_pause(across, "piece", "end"))
    visits = pieces.select(*piece, F.max("begins").over(across).alias("session_start"))
    return touched.join(visits, piece).groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("n").alias("events"),
        F.count_distinct("product_id").alias("products"), F.max("bought").alias("bought"),
    )


def user_retention(events: DataFrame) -> DataFrame:
    """How many users of each first day came back: ``(cohort_day, days_after, cohort_users, active_users)``.

    A user belongs to the first UTC day of their events, by event time.  One
    aggregation gathers each user's days, at most one entry per calendar day.
    """
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    users = known.groupBy("user_id").agg(F.collect_set(utc_date("ts")).alias("days"))
    active = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count(F.lit(1)).alias("active_users"))
    whole = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "days_after", whole.alias("cohort_users"), "active_users")


def regional_demand(events: DataFrame) -> DataFrame:
    """Users, purchases and the median price paid per city and category, with subtotals.

    ``(city, category, users, purchases, median_price)``; a null name stands
    for all.  Names are equal when they agree in composed Unicode form and lower
    case without white space around them.  Rows that agree in all event fields
    are one event.  Events without a city or category count in the rows that
    span all of them.  A task holds the places of one user at a time, and medians are read
    off sorted prices, so that neither has to fit in memory for a whole group.
    """

    @F.arrow_udf("string")
    def composed(names: pa.Array) -> pa.Array:
        coded = names.dictionary_encode()  # pyarrow's own normalisation leaves letters decomposed
        forms = [unicodedata.normalize("NFC", name) for name in coded.dictionary.to_pylist()]
        return pa.array(forms, pa.string()).take(coded.indices)

    def name(column: str) -> Column:
        return F.btrim(F.lower(composed(column)), F.lit(" \t\n\x0b\x0c\r\u00a0"))

    def place(city: Column, category: Column) -> Column:
        return F.struct(city.alias("city"), category.alias("category"))

    all_names = F.lit(None).cast("string")
    city, category = F.col("city"), F.col("category")
    names = [name("user_city").alias("city"), name("product_cat").alias("category")]

    pair = F.when(city.isNotNull() & category.isNotNull(), place(city, category))
    visitors = events.select("user_id", *names).groupBy("user_id").agg(
        F.collect_set(pair).alias("pairs"), F.collect_set("city").alias("cities"), F.collect_set("category").alias("categories")
    )
    places = F.concat(
        "pairs", F.transform("cities", lambda c: place(c, all_names)), F.transform("categories", lambda c: place(all_names, c)),
        F.array(place(all_names, all_names)),
    )
    users = visitors.select("user_id", F.inline(places)).groupBy("city", "category").agg(F.count("user_id").alias("users"))

    once = events.where(F.col("action_type") == PURCHASE).select(*EVENT_COLUMNS).distinct()
    spans = F.array_distinct(F.array(*[place(a, b) for a in (city, all_names) for b in (category, all_names)]))
    paid = once.select(*names, F.when(~F.isnan("price"), F.col("price")).alias("paid")).select("paid", F.inline(spans))
    prices = paid.groupBy("city", "category", "paid").agg(F.count(F.lit(1)).alias("n"), F.count("paid").alias("priced"))
    group = Window.partitionBy("city", "category").orderBy("paid")
    every = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = prices.withColumns({"all": F.sum("priced").over(every), "last": F.sum("priced").over(so_far)})
    # An even number of prices has two in the middle: at least half of all lie at or below the one, and at or above the other.
    middle = F.when((F.col("last") * 2 >= F.col("all")) & ((F.col("last") - F.col("priced")) * 2 <= F.col("all")), F.col("paid"))
    sales = ranked.groupBy("city", "category").agg(
        F.sum("n").alias("purchases"), (F.min(middle) / 2 + F.max(middle) / 2).alias("median_price")
    )
    return users.unionByName(sales, True).groupBy("city", "category").agg(
        F.coalesce(F.sum("users"), F.lit(0)).alias("users"), F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
        F.max("median_price").alias("median_price"),
    )


def traffic_anomalies(events: DataFrame, hours: int = 24, deviations: int = 3) -> DataFrame:
    """Hours in which an action was far more or less frequent than in the ``hours`` before.

    ``(hour_start, action_type, events, expected, kind)`` with kind ``burst``
    or ``outage``: the count lies more than ``deviations`` standard deviations
    from the mean.  Hours without events count as zero.  The test is done on
    whole numbers, so a count exactly at the bound is never reported.
    """
    actions = [LIKE, WISH, PURCHASE]
    known = events.where(F.col("ts").isNotNull() & F.col("action_type").isin(actions))
    counts = known.groupBy(time_slot("ts", HOUR).alias("hour"), "action_type").agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    slots = span.select("first", F.explode(F.sequence("first", "last")).alias("hour"))
    every = slots.select("first", "hour", F.explode(F.array(*map(F.lit, actions))).alias("action_type"))
    filled = every.join(counts, ["hour", "action_type"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("decimal(13,0)"))
    before = Window.partitionBy("action_type").orderBy("hour").rowsBetween(-hours, -1)
    judged = filled.withColumn("sum", F.sum("n").over(before)).withColumn("squares", F.sum(F.col("n") * F.col("n")).over(before))
    off = F.col("n") * hours - F.col("sum")
    unusual = off * off > (F.col("squares") * hours - F.col("sum") * F.col("sum")) * deviations**2
    return judged.where((F.col("hour") >= F.col("first") + hours) & unusual).select(
        slot_start("hour", HOUR).alias("hour_start"), "action_type", F.col("n").cast("long").alias("events"),
        (F.col("sum").cast("double") / hours).alias("expected"), F.when(off > 0, "burst").otherwise("outage").alias("kind"),
    )
