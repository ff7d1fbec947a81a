"""Alerts on a stream of quotes, with the last price of every listing stored after each micro-batch."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.operators import cleaning

LISTING = ["sku_id", "platform", "shop_id"]
FOLLOWED = (
    "quote_id bigint, date date, sku_id string, platform string, shop_id string, prev_price double, price double, "
    "alert boolean, latest boolean"
)


class ListingFollower:
    """``foreachBatch`` handler that compares each quote with the one before it of its listing.

    A micro-batch stores, in one table and under its own number, its alerts and the latest quote of
    every listing so far. The next one starts from those; a replay replaces them.
    """

    def __init__(self, root: str, jump: str):
        self.out = f"{root}/price_alerts"
        self.jump = F.lit(Decimal(jump))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        columns = ["quote_id", "date", *LISTING, "price"]
        quotes = cleaning.valid_quotes(batch).where("shop_id is not null").select(*columns, F.lit(True).alias("new"))
        if batch_id:
            stored = batch.sparkSession.read.schema(FOLLOWED).parquet(f"{self.out}/batch={batch_id - 1}")
            quotes = quotes.unionByName(stored.where("latest").select(*columns, F.lit(False).alias("new")))
        # The stored quote comes first. Copies of a quote count once, also when a batch ends between them.
        arrival = Window.partitionBy(*LISTING).orderBy("new", "quote_id")
        counted = quotes.withColumn("_seen", F.max("quote_id").over(arrival.rowsBetween(Window.unboundedPreceding, -1)))
        counted = counted.where("_seen is null or quote_id > _seen")
        price, before = (F.col(c).cast("decimal(18,6)") for c in ("price", "prev_price"))
        followed = counted.withColumns(
            {"prev_price": F.lag("price").over(arrival), "latest": F.lead("quote_id").over(arrival).isNull()}
        ).withColumn("alert", F.coalesce(F.abs(price - before) >= before * self.jump, F.lit(False)))
        kept = followed.where("alert or latest").select("quote_id", "date", *LISTING, "prev_price", "price", "alert", "latest")
        kept.write.mode("overwrite").parquet(f"{self.out}/batch={batch_id}")


def start_price_alert_stream(
    stream: DataFrame, root: str, checkpoint: str, *, jump: str = "0.5", **trigger
) -> StreamingQuery:
    """Store an alert for each quote whose price is at least ``jump`` off the listing's previous one.

    A listing is one shop's offer of a SKU. Quotes arrive in order of ``quote_id``; those with a quote
    day, a positive price, valid sales, a name and a shop count, however late they are. The jump is
    reckoned on decimal prices, so exactly one half raises an alert. A restart neither loses nor
    repeats any.
    """
    return (
        stream.writeStream.foreachBatch(ListingFollower(root, jump))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def price_alerts_output(spark: SparkSession, root: str) -> DataFrame:
    followed = spark.read.schema(FOLLOWED).parquet(f"{root}/price_alerts")
    return followed.where("alert").select(
        "quote_id", "date", *LISTING, "prev_price", "price",
        ((F.col("price") / F.col("prev_price") - 1) * 100).alias("change_pct"),
    )
