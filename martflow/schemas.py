"""Declared column layouts of the warehouse.

Log fields arrive as JSON text and stay strings. Shop extracts are typed:
ids and counts are bigint, money is decimal(16,2), times are timestamps
without zone, birthdays are dates and codes are strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Device fields shared by launch records and event envelopes, as
# (JSON key, column name), in the order they are output.
COMMON_FIELDS = [
    ("mid", "mid_id"),
    ("uid", "user_id"),
    ("vc", "version_code"),
    ("vn", "version_name"),
    ("l", "lang"),
    ("sr", "source"),
    ("os", "os"),
    ("ar", "area"),
    ("md", "model"),
    ("ba", "brand"),
    ("sv", "sdk_version"),
    ("g", "gmail"),
    ("hw", "height_width"),
    ("t", "app_time"),
    ("nw", "network"),
    ("ln", "lng"),
    ("la", "lat"),
]
COMMON_COLUMNS = [name for _, name in COMMON_FIELDS]
# The 16 device attributes other than the device id itself.
DEVICE_ATTRIBUTES = COMMON_COLUMNS[1:]

# Launch-only fields of a launch record, in output order.
LAUNCH_FIELDS = ["entry", "open_ad_type", "action", "loading_time", "detail", "extend1"]

# Payload keys of each event type, in output order (keys are case-sensitive).
EVENT_PAYLOADS = {
    "display": ["action", "goodsid", "place", "extend1", "category"],
    "newsdetail": ["entry", "action", "goodsid", "showtype", "news_staytime",
                   "loading_time", "type1", "category"],
    "loading": ["action", "loading_time", "loading_way", "extend1", "extend2", "type", "type1"],
    "ad": ["entry", "action", "contentType", "displayMills", "itemId", "activityId"],
    "notification": ["action", "noti_type", "ap_time", "content"],
    "active_background": ["active_source"],
    "comment": ["comment_id", "userid", "p_comment_id", "content", "addtime", "other_id",
                "praise_count", "reply_count"],
    "favorites": ["id", "course_id", "userid", "add_time"],
    "praise": ["id", "userid", "target_id", "type", "add_time"],
    "error": ["errorBrief", "errorDetail"],
}

# Order status codes and the milestone each one stamps.
ORDER_MILESTONES = [
    ("1001", "create_time"),
    ("1002", "payment_time"),
    ("1003", "cancel_time"),
    ("1004", "finish_time"),
    ("1005", "refund_time"),
    ("1006", "refund_finish_time"),
]

# Review grades and the measure each one counts.
APPRAISE_CODES = [
    ("1201", "appraise_good_count"),
    ("1202", "appraise_mid_count"),
    ("1203", "appraise_bad_count"),
    ("1204", "appraise_default_count"),
]

OPEN_END = "9999-12-31"

_L = T.LongType()
_S = T.StringType()
_M = T.DecimalType(16, 2)
_TS = T.TimestampNTZType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Shop extracts as landed, each with its extract day `dt`.
SHOP_TABLES: dict[str, T.StructType] = {
    "order_info": _struct(
        ("id", _L), ("final_total_amount", _M), ("order_status", _S), ("user_id", _L),
        ("out_trade_no", _S), ("create_time", _TS), ("operate_time", _TS), ("province_id", _L),
        ("benefit_reduce_amount", _M), ("original_total_amount", _M), ("feight_fee", _M),
        ("dt", _D)),
    "order_status_log": _struct(
        ("id", _L), ("order_id", _L), ("order_status", _S), ("operate_time", _TS), ("dt", _D)),
    "order_detail": _struct(
        ("id", _L), ("order_id", _L), ("user_id", _L), ("sku_id", _L), ("sku_name", _S),
        ("order_price", _M), ("sku_num", _L), ("create_time", _TS), ("dt", _D)),
    "payment_info": _struct(
        ("id", _L), ("out_trade_no", _S), ("order_id", _L), ("user_id", _L),
        ("alipay_trade_no", _S), ("total_amount", _M), ("subject", _S), ("payment_type", _S),
        ("payment_time", _TS), ("dt", _D)),
    "order_refund_info": _struct(
        ("id", _L), ("user_id", _L), ("order_id", _L), ("sku_id", _L), ("refund_type", _S),
        ("refund_num", _L), ("refund_amount", _M), ("refund_reason_type", _S),
        ("create_time", _TS), ("dt", _D)),
    "comment_info": _struct(
        ("id", _L), ("user_id", _L), ("sku_id", _L), ("spu_id", _L), ("order_id", _L),
        ("appraise", _S), ("comment_txt", _S), ("create_time", _TS), ("dt", _D)),
    "cart_info": _struct(
        ("id", _L), ("user_id", _L), ("sku_id", _L), ("cart_price", _M), ("sku_num", _L),
        ("sku_name", _S), ("create_time", _TS), ("operate_time", _TS), ("is_ordered", _S),
        ("order_time", _TS), ("dt", _D)),
    "favor_info": _struct(
        ("id", _L), ("user_id", _L), ("sku_id", _L), ("spu_id", _L), ("is_cancel", _S),
        ("create_time", _TS), ("cancel_time", _TS), ("dt", _D)),
    "coupon_use": _struct(
        ("id", _L), ("coupon_id", _L), ("user_id", _L), ("order_id", _L), ("coupon_status", _S),
        ("get_time", _TS), ("using_time", _TS), ("used_time", _TS), ("dt", _D)),
    "user_info": _struct(
        ("id", _L), ("name", _S), ("birthday", _D), ("gender", _S), ("email", _S),
        ("user_level", _S), ("create_time", _TS), ("operate_time", _TS), ("dt", _D)),
    "sku_info": _struct(
        ("id", _L), ("spu_id", _L), ("price", _M), ("sku_name", _S), ("sku_desc", _S),
        ("weight", _M), ("tm_id", _L), ("category3_id", _L), ("create_time", _TS), ("dt", _D)),
}

APP_LOG = _struct(("line", _S), ("dt", _D))


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
