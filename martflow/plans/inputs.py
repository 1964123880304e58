"""Derived inputs shared by the queries: parsed logs and daily summaries over day ranges.

``Inputs`` reads the landed tables under one folder and builds the detail and
summary DataFrames a query needs, lazily. Ranges are ``[first, last]``;
``first = None`` means every day up to ``last``.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import in_days, to_day
from martflow.operators import daily, logs, model
from martflow.sources.tables import day_bounds, read_input

#: Status code of a new order.
CREATED = "1001"


class Inputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_input(self.spark, self.root, name)
        return self._tables[name]

    @cached_property
    def bounds(self) -> tuple[_dt.date, _dt.date]:
        """First and last landed log day."""
        lo, hi = day_bounds(self.table("app_log").select("dt"))
        if lo is None:
            raise ValueError(f"app_log under {self.root} holds no days")
        return lo, hi

    def day(self, day: str | _dt.date | None) -> _dt.date:
        """The business day: as given, else the latest landed log day."""
        return to_day(day) if day is not None else self.bounds[1]

    @property
    def first_day(self) -> _dt.date:
        return self.bounds[0]

    # ------------------------------------------------------------ logs

    def lines(self, first: _dt.date | None, last: _dt.date) -> DataFrame:
        """Landed log lines of the days."""
        df = self.table("app_log")
        if first is None:
            return df.where(F.col("dt") <= F.lit(last))
        return df.where(F.col("dt").between(F.lit(first), F.lit(last)))

    def launches(self, first: _dt.date | None, last: _dt.date) -> DataFrame:
        return logs.parse_launches(self.lines(first, last))

    def base_events(self, first: _dt.date | None, last: _dt.date) -> DataFrame:
        return logs.explode_events(self.lines(first, last))

    # ------------------------------------------------------------ summaries

    def device_daily(self, first: _dt.date | None, last: _dt.date) -> DataFrame:
        return daily.device_daily(self.launches(first, last))

    def user_daily(self, first: _dt.date | None, last: _dt.date) -> DataFrame:
        t = self.table
        return daily.user_daily(self.launches(first, last), t("cart_info"), t("order_info"),
                                t("payment_info"), first, last)

    def sku_daily(self, first: _dt.date | None, last: _dt.date) -> DataFrame:
        t = self.table
        return daily.sku_daily(t("order_detail"), t("order_info"), t("payment_info"),
                               t("order_refund_info"), t("cart_info"), t("favor_info"),
                               t("comment_info"), first, last)

    def coupon_daily(self, first: _dt.date | None, last: _dt.date) -> DataFrame:
        return daily.coupon_daily(self.table("coupon_use"), first, last)

    def user_history(self, day: _dt.date) -> DataFrame:
        return model.user_history(self.table("user_info"), day)

    def sale_detail_daily(self, first: _dt.date | None, last: _dt.date) -> DataFrame:
        t = self.table
        return daily.sale_detail_daily(t("order_detail"), self.user_history(last), t("sku_info"),
                                       first, last)

    def merged_orders(self, day: _dt.date) -> DataFrame:
        return model.merge_orders(self.table("order_info"), self.table("order_status_log"), day)

    def orders_created(self, first: _dt.date, last: _dt.date) -> DataFrame:
        """The merged state on ``last`` of the orders created in [first, last]; no other order is merged."""
        log = self.table("order_status_log").where(F.col("dt") <= F.lit(last))
        created = log.where((F.col("order_status") == CREATED) & in_days(F.col("operate_time"), first, last))
        ids = created.select(F.col("order_id").alias("created_id")).distinct()
        info = self.table("order_info")
        merged = model.merge_orders(info.join(ids, info["id"] == ids["created_id"], "left_semi"),
                                    log.join(ids, log["order_id"] == ids["created_id"], "left_semi"), last)
        return merged.where(in_days(F.col("create_time"), first, last))
