"""Rows that wait: order lines not loaded yet, and what the feeds said about their orders.

Loading one extract day needs every line that is not in the fact, with all rows of its
order filed so far. Each load therefore stores, beside the fact:

* ``waiting_order_items``: the latest row of every line that is not loaded, whatever it
  waits for (its order, customer, product or seller, or a corrected row);
* ``waiting_shop_orders``, ``waiting_order_payments``, ``waiting_order_reviews``: all rows
  of orders that have such a line or no loaded line at all;
* ``waiting_through``: the last extract day that these tables cover.

The next load reads them and the rows filed since. From the fact it reads the two key
columns alone, to leave out lines that were sent again. Only an order that gets a further
line after all its others were loaded has its rows looked up in the whole feeds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.facts import LINE_KEY
from starweave.operators.reduce import latest_per_key
from starweave.plans.storage import Warehouse, materialize
from starweave.sources.raw import Feeds

#: What the fact needs of each feed.
COLUMNS = {
    "order_items": [*LINE_KEY, "product_id", "seller_id", "price", "freight_value", "file_date"],
    "shop_orders": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "file_date",
    ],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value", "file_date"],
    "order_reviews": ["review_id", "order_id", "review_score", "file_date"],
}
ORDER_FEEDS = [name for name in COLUMNS if name != "order_items"]


@dataclass(frozen=True)
class Waiting:
    """``rows``: by feed, the lines to look at and all rows of their orders. ``loaded``:
    keys of lines in the fact that belong to orders of these rows, None without a fact."""

    rows: dict[str, DataFrame]
    loaded: DataFrame | None


def covered_through(wh: Warehouse) -> dt.date | None:
    """The last extract day that the stored waiting rows cover, None without any."""
    return wh.read("waiting_through").first()["day"] if wh.has("waiting_through") else None


def all_waiting(staging: Feeds, fact: DataFrame | None) -> Waiting:
    """Waiting rows found in whole feeds, for a first load or a warehouse without stored ones."""
    rows = {name: staging[name].select(*columns) for name, columns in COLUMNS.items()}
    loaded = fact.select(*LINE_KEY) if fact is not None else None
    if loaded is not None:
        rows["order_items"] = rows["order_items"].join(loaded, LINE_KEY, "left_anti")
    return Waiting(rows, loaded)


def waiting_with(recent: Feeds, staging: Feeds, wh: Warehouse) -> Waiting:
    """Stored waiting rows and the ``recent`` ones filed since; ``staging`` has every row."""
    rows = {n: wh.read(f"waiting_{n}").unionByName(recent[n].select(*columns)).distinct() for n, columns in COLUMNS.items()}
    touched = materialize(reduce(DataFrame.union, [r.select("order_id") for r in rows.values()]).distinct(), "waiting")
    loaded = materialize(wh.read("fact_orders").select(*LINE_KEY).join(touched, "order_id", "left_semi"), "waiting")
    rows["order_items"] = rows["order_items"].join(loaded, LINE_KEY, "left_anti")
    stored = wh.read("waiting_order_items").select("order_id")
    grown = rows["order_items"].join(loaded, "order_id", "left_semi").join(stored, "order_id", "left_anti")
    grown = materialize(grown.select("order_id").distinct(), "waiting")
    if not grown.isEmpty():
        for name in ORDER_FEEDS:
            earlier = staging[name].select(*COLUMNS[name]).join(grown, "order_id", "left_semi")
            rows[name] = rows[name].unionByName(earlier).distinct()
    return Waiting(rows, loaded)


def keep_waiting(
    wh: Warehouse, found: Waiting, left: DataFrame, without_line: DataFrame, through: dt.date, run_id: str
) -> None:
    """Store what still waits after a load: the lines ``left`` out of the fact and all rows of their orders.

    ``without_line`` holds the ids of orders for which the load saw no line.
    """
    wh.write_snapshot("waiting_order_items", latest_per_key(left.select(*COLUMNS["order_items"]), LINE_KEY), run_id=run_id)
    if found.loaded is not None:
        without_line = without_line.join(found.loaded.select("order_id"), "order_id", "left_anti")
    # few orders wait, so their ids are found first and whole rows need not be shuffled
    waiting = materialize(without_line.union(left.select("order_id")).distinct(), "waiting")
    for name in ORDER_FEEDS:
        wh.write_snapshot(f"waiting_{name}", found.rows[name].join(waiting, "order_id", "left_semi"), run_id=run_id)
    day = wh.spark.createDataFrame([(through,)], "day date")
    wh.write_snapshot("waiting_through", day.coalesce(1), run_id=run_id)
