"""Building small raw tables by hand, in the raw datasets' own layouts.

Every id, name, price and timestamp built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "sellers": "seller_id string, seller_state string, seller_city string, "
               "source_file string, landed_at timestamp",
    "order_headers": "order_id string, customer_id string, seller_id string, order_status string, "
                     "order_purchase_ts string, estimated_delivery_at string, delivered_at string, "
                     "source_file string, landed_at timestamp",
    "order_items": "order_id string, item_no string, seller_id string, product_id string, "
                   "quantity string, unit_price string, freight_value string, "
                   "source_file string, landed_at timestamp",
    "order_reviews": "review_id string, order_id string, review_score string, review_comment string, "
                     "review_ts string, source_file string, landed_at timestamp",
}

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def at(days: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def raw(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def order(oid, seller="S1", purchase="2025-01-10 10:00:00", estimate="2025-01-20 00:00:00",
          delivered=None, status="delivered", customer="C1", file="f1", landed=None):
    return (oid, customer, seller, status, purchase, estimate, delivered, file, landed or T0)


def item(oid, no="1", seller="S1", qty="1", price="10.00", freight="1.00", product="P1",
         file="i1", landed=None):
    return (oid, no, seller, product, qty, price, freight, file, landed or T0)


def review(rid, oid, score="5", ts="2025-01-25 10:00:00", comment=None, file="r1", landed=None):
    return (rid, oid, score, comment, ts, file, landed or T0)


def seller(sid, state="VR", city="Hub", file="s1", landed=None):
    return (sid, state, city, file, landed or T0)
