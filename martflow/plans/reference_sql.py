"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is an independent statement of one query over the landed
tables, registered as views under their own names (``app_log``,
``order_info``, ...). The business day D is the latest landed log day, as in
``martflow.plans.queries``. Tests run these in DuckDB and compare results with
the Spark queries; nothing in the library executes them.

The SQL is written from the query definitions, not from the Spark code: it
uses DuckDB's JSON functions instead of Spark's parsers, window-free
formulations where the Spark code uses masks, and so on.
"""

from __future__ import annotations

import textwrap

# ---------------------------------------------------------------- shared CTEs

DAY = "p AS (SELECT max(dt) AS d FROM app_log)"

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.replace("{x}", x)


LINE_KINDS = (
    "kinds AS (\n"
    "  SELECT line, dt, body, trimmed,\n"
    "    CASE WHEN regexp_matches(line, '^[0-9]{13}\\|')\n"
    "         THEN CASE WHEN body LIKE '{%}' THEN 'event' END\n"
    "         WHEN contains(line, 'start') AND trimmed LIKE '{%}' THEN 'launch' END AS kind\n"
    "  FROM (SELECT line, dt,\n"
    f"          {_trim(r'''regexp_replace(substr(line, 15), '\|+$', '')''')} AS body,\n"
    f"          {_trim('line')} AS trimmed\n"
    "        FROM app_log WHERE line IS NOT NULL))"
)

COMMON = [("mid", "mid_id"), ("uid", "user_id"), ("vc", "version_code"), ("vn", "version_name"),
          ("l", "lang"), ("sr", "source"), ("os", "os"), ("ar", "area"), ("md", "model"),
          ("ba", "brand"), ("sv", "sdk_version"), ("g", "gmail"), ("hw", "height_width"),
          ("t", "app_time"), ("nw", "network"), ("ln", "lng"), ("la", "lat")]
ATTRS = [c for _, c in COMMON[1:]]
LAUNCH_ONLY = ["entry", "open_ad_type", "action", "loading_time", "detail", "extend1"]

_launch_cols = ",\n    ".join(
    [f"CASE WHEN ok THEN json_extract_string(trimmed, '$.{k}') END AS {c}" for k, c in COMMON]
    + [f"CASE WHEN ok THEN json_extract_string(trimmed, '$.{k}') END AS {k}" for k in LAUNCH_ONLY])
LAUNCHES = (
    "launches AS (\n  SELECT\n    " + _launch_cols + ",\n    dt\n"
    "  FROM (SELECT *, json_valid(trimmed) AS ok FROM kinds WHERE kind = 'launch'))"
)

_cm_cols = ",\n    ".join(
    f"coalesce(CASE WHEN ok THEN json_extract_string(body, '$.cm.{k}') END, '') AS {c}"
    for k, c in COMMON)
ENVELOPES = (
    "envelopes AS (\n  SELECT\n    " + _cm_cols + ",\n"
    "    substr(line, 1, 13) AS server_time,\n"
    "    CASE WHEN ok AND json_type(body, '$.et') = 'ARRAY'\n"
    "         THEN json_array_length(body, '$.et') ELSE 0 END AS et_count,\n"
    "    CASE WHEN ok AND json_type(body, '$.et') = 'ARRAY'\n"
    "         THEN json_extract(body, '$.et[*]') END AS et,\n"
    "    dt\n"
    "  FROM (SELECT *, json_valid(body) AS ok FROM kinds WHERE kind = 'event'))"
)

_common_list = ", ".join(c for _, c in COMMON)
BASE_EVENTS = (
    "base_events AS (\n"
    f"  SELECT {_common_list},\n"
    "    json_extract_string(e, '$.en') AS event_name,\n"
    "    json_extract(e, '$.kv')::VARCHAR AS event_json,\n"
    "    server_time, dt\n"
    f"  FROM (SELECT {_common_list}, server_time, dt, unnest(et) AS e FROM envelopes)\n"
    "  WHERE json_type(e) = 'OBJECT' AND json_extract_string(e, '$.en') IS NOT NULL\n"
    "    AND json_extract(e, '$.kv') IS NOT NULL)"
)

_dd_attrs = ",\n    ".join(
    f"coalesce(string_agg(DISTINCT {c}, '|' ORDER BY {c}), '') AS {c}" for c in ATTRS)
DEVICE_DAILY_ALL = (
    "device_daily AS (\n  SELECT mid_id,\n    " + _dd_attrs + ",\n"
    "    count(*)::BIGINT AS login_count, dt\n"
    "  FROM launches GROUP BY dt, mid_id)"
)

_topic_attrs = ",\n    ".join(f"arg_max({c}, dt) AS {c}" for c in ATTRS)
DEVICE_TOPIC = (
    "device_topic AS (\n  SELECT mid_id,\n    " + _topic_attrs + ",\n"
    "    min(dt) AS login_date_first, max(dt) AS login_date_last,\n"
    "    coalesce(sum(CASE WHEN dt = (SELECT d FROM p) THEN login_count END), 0)::BIGINT\n"
    "      AS login_day_count,\n"
    "    sum(login_count)::BIGINT AS login_count,\n"
    "    (SELECT d FROM p) AS dt\n"
    "  FROM device_daily WHERE dt <= (SELECT d FROM p) GROUP BY mid_id)"
)

USER_DAILY_ALL = """user_daily AS (
  SELECT user_id,
    coalesce(sum(login_count), 0)::BIGINT AS login_count,
    coalesce(sum(cart_count), 0)::BIGINT AS cart_count,
    coalesce(sum(cart_amount), 0)::DECIMAL(38,2) AS cart_amount,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(order_amount), 0)::DECIMAL(38,2) AS order_amount,
    coalesce(sum(payment_count), 0)::BIGINT AS payment_count,
    coalesce(sum(payment_amount), 0)::DECIMAL(38,2) AS payment_amount,
    dt
  FROM (
    SELECT TRY_CAST(""" + _trim("user_id") + """ AS BIGINT) AS user_id, dt, 1 AS login_count,
           NULL::INT AS cart_count, NULL::DECIMAL(38,2) AS cart_amount, NULL::INT AS order_count,
           NULL::DECIMAL(38,2) AS order_amount, NULL::INT AS payment_count,
           NULL::DECIMAL(38,2) AS payment_amount
    FROM launches WHERE regexp_matches(""" + _trim("user_id") + """, '^[+-]?[0-9]+$')
    UNION ALL
    SELECT user_id, dt, NULL, 1, cart_price * sku_num, NULL, NULL, NULL, NULL
    FROM cart_info WHERE create_time::DATE = dt
    UNION ALL
    SELECT user_id, dt, NULL, NULL, NULL, 1, final_total_amount, NULL, NULL
    FROM order_info WHERE create_time::DATE = dt
    UNION ALL
    SELECT user_id, dt, NULL, NULL, NULL, NULL, NULL, 1, total_amount FROM payment_info
  ) u
  WHERE user_id IS NOT NULL
  GROUP BY dt, user_id)"""

SKU_MEASURES = ["order_count", "order_num", "order_amount", "payment_count", "payment_num",
                "payment_amount", "refund_count", "refund_num", "refund_amount", "cart_count",
                "cart_num", "favor_count", "appraise_good_count", "appraise_mid_count",
                "appraise_bad_count", "appraise_default_count"]


def _money(m: str) -> bool:
    return m.endswith("amount")


_sku_sums = ",\n    ".join(
    f"coalesce(sum({m}), 0)::{'DECIMAL(38,2)' if _money(m) else 'BIGINT'} AS {m}"
    for m in SKU_MEASURES)


def _sku_row(values: dict[str, str]) -> str:
    return ", ".join(f"{values.get(m, 'NULL')} AS {m}" for m in SKU_MEASURES)


SKU_DAILY_ALL = (
    "lines AS (SELECT DISTINCT ON (id) * FROM order_detail),\n"
    "created AS (SELECT id AS order_id, min(create_time::DATE) AS cday FROM order_info GROUP BY id),\n"
    "sku_daily AS (\n  SELECT sku_id,\n    " + _sku_sums + ",\n    dt\n  FROM (\n"
    "    SELECT sku_id, dt, " + _sku_row({"order_count": "1", "order_num": "sku_num",
                                          "order_amount": "order_price * sku_num"})
    + " FROM lines\n    UNION ALL\n"
    "    SELECT l.sku_id, pay.dt, " + _sku_row({"payment_count": "1", "payment_num": "l.sku_num",
                                               "payment_amount": "l.order_price * l.sku_num"})
    + "\n    FROM payment_info pay JOIN created c ON c.order_id = pay.order_id\n"
    "      JOIN lines l ON l.order_id = pay.order_id\n"
    "    WHERE c.cday BETWEEN pay.dt - 1 AND pay.dt AND l.dt BETWEEN pay.dt - 1 AND pay.dt\n"
    "    UNION ALL\n"
    "    SELECT sku_id, dt, " + _sku_row({"refund_count": "1", "refund_num": "refund_num",
                                          "refund_amount": "refund_amount"})
    + " FROM order_refund_info\n    UNION ALL\n"
    "    SELECT sku_id, dt, " + _sku_row({"cart_count": "1", "cart_num": "sku_num"})
    + " FROM cart_info WHERE create_time::DATE = dt\n    UNION ALL\n"
    "    SELECT sku_id, dt, " + _sku_row({"favor_count": "1"})
    + " FROM favor_info WHERE create_time::DATE = dt\n    UNION ALL\n"
    "    SELECT sku_id, dt, " + _sku_row({
        "appraise_good_count": "(appraise = '1201')::INT",
        "appraise_mid_count": "(appraise = '1202')::INT",
        "appraise_bad_count": "(appraise = '1203')::INT",
        "appraise_default_count": "(appraise = '1204')::INT"})
    + " FROM comment_info\n  ) u GROUP BY dt, sku_id)"
)


def _trailing_name(m: str) -> str:
    prefix, rest = m.split("_", 1)
    return f"{prefix}_last_30d_{rest}"


_sku_topic_cols = ",\n    ".join(
    f"coalesce(sum(CASE WHEN dt >= (SELECT d FROM p) - 30 THEN {m} END), 0)"
    f"::{'DECIMAL(38,2)' if _money(m) else 'BIGINT'} AS {_trailing_name(m)},\n"
    f"    coalesce(sum({m}), 0)::{'DECIMAL(38,2)' if _money(m) else 'BIGINT'} AS {m}"
    for m in SKU_MEASURES)
SKU_TOPIC = (
    "sku_totals AS (\n  SELECT sku_id,\n    " + _sku_topic_cols + "\n"
    "  FROM sku_daily WHERE dt <= (SELECT d FROM p) GROUP BY sku_id),\n"
    "sku_topic AS (\n  SELECT t.sku_id, s.spu_id, " + ", ".join(
        f"t.{c}" for m in SKU_MEASURES for c in (_trailing_name(m), m)) + ",\n"
    "    (SELECT d FROM p) AS dt\n"
    "  FROM sku_totals t LEFT JOIN (SELECT DISTINCT id, spu_id FROM sku_info\n"
    "    WHERE dt = (SELECT d FROM p)) s ON s.id = t.sku_id)"
)

USER_TOPIC = """user_topic AS (
  SELECT user_id,
    min(CASE WHEN login_count > 0 THEN dt END) AS login_date_first,
    max(CASE WHEN login_count > 0 THEN dt END) AS login_date_last,
    count(*) FILTER (WHERE login_count > 0)::BIGINT AS login_count,
    count(*) FILTER (WHERE login_count > 0 AND dt >= (SELECT d FROM p) - 30)::BIGINT
      AS login_last_30d_count,
    min(CASE WHEN order_count > 0 THEN dt END) AS order_date_first,
    max(CASE WHEN order_count > 0 THEN dt END) AS order_date_last,
    sum(order_count)::BIGINT AS order_count,
    sum(order_amount)::DECIMAL(38,2) AS order_amount,
    coalesce(sum(order_count) FILTER (WHERE dt >= (SELECT d FROM p) - 30), 0)::BIGINT
      AS order_last_30d_count,
    coalesce(sum(order_amount) FILTER (WHERE dt >= (SELECT d FROM p) - 30), 0)::DECIMAL(38,2)
      AS order_last_30d_amount,
    min(CASE WHEN payment_count > 0 THEN dt END) AS payment_date_first,
    max(CASE WHEN payment_count > 0 THEN dt END) AS payment_date_last,
    sum(payment_count)::BIGINT AS payment_count,
    sum(payment_amount)::DECIMAL(38,2) AS payment_amount,
    coalesce(sum(payment_count) FILTER (WHERE dt >= (SELECT d FROM p) - 30), 0)::BIGINT
      AS payment_last_30d_count,
    coalesce(sum(payment_amount) FILTER (WHERE dt >= (SELECT d FROM p) - 30), 0)::DECIMAL(38,2)
      AS payment_last_30d_amount,
    (SELECT d FROM p) AS dt
  FROM user_daily WHERE dt <= (SELECT d FROM p) GROUP BY user_id)"""

SKU_DAILY_D = "sku_day AS (SELECT * FROM sku_daily WHERE dt = (SELECT d FROM p))"


def _q(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + textwrap.dedent(body).strip() + "\n"


_LOG = (DAY, LINE_KINDS)
_DEVICE = (*_LOG, LAUNCHES, DEVICE_DAILY_ALL, DEVICE_TOPIC)

# ---------------------------------------------------------------- log queries

CLEAN_LOG_LINES = _q(*_LOG, body="""
    SELECT line, dt FROM kinds WHERE kind IS NOT NULL AND dt = (SELECT d FROM p)""")

ROUTE_LOG_LINES = _q(DAY, body="""
    SELECT line,
      CASE WHEN regexp_matches(line, '^[0-9]{13}\\|') THEN 'topic_event'
           WHEN contains(line, 'start') THEN 'topic_start'
           ELSE 'topic_event' END AS topic,
      dt
    FROM app_log WHERE dt = (SELECT d FROM p)""")

PARSE_LAUNCHES = _q(*_LOG, LAUNCHES, body="""
    SELECT * FROM launches WHERE dt = (SELECT d FROM p)""")

PARSE_ENVELOPES = _q(*_LOG, ENVELOPES, body=f"""
    SELECT {_common_list}, server_time, et_count::BIGINT AS et_count, dt
    FROM envelopes WHERE dt = (SELECT d FROM p)""")

EXPLODE_EVENTS = _q(*_LOG, ENVELOPES, BASE_EVENTS, body="""
    SELECT * FROM base_events WHERE dt = (SELECT d FROM p)""")


def _typed_sql(event_name: str, keys: list[str]) -> str:
    cols = []
    for k in keys:
        expr = f"json_extract_string(event_json, '$.{k}')"
        if event_name == "notification" and k == "noti_type":
            expr = f"coalesce({expr}, json_extract_string(event_json, '$.type'))"
        cols.append(f"{expr} AS \"{k}\"")
    return _q(*_LOG, ENVELOPES, BASE_EVENTS, body=f"""
        SELECT {_common_list}, {', '.join(cols)}, server_time, dt
        FROM base_events
        WHERE dt = (SELECT d FROM p) AND event_name = '{event_name}'""")


DISPLAY_EVENTS = _typed_sql("display", ["action", "goodsid", "place", "extend1", "category"])
NEWSDETAIL_EVENTS = _typed_sql("newsdetail", ["entry", "action", "goodsid", "showtype",
                                              "news_staytime", "loading_time", "type1",
                                              "category"])
LOADING_EVENTS = _typed_sql("loading", ["action", "loading_time", "loading_way", "extend1",
                                        "extend2", "type", "type1"])
AD_EVENTS = _typed_sql("ad", ["entry", "action", "contentType", "displayMills", "itemId",
                              "activityId"])
NOTIFICATION_EVENTS = _typed_sql("notification", ["action", "noti_type", "ap_time", "content"])
BACKGROUND_EVENTS = _typed_sql("active_background", ["active_source"])
COMMENT_EVENTS = _typed_sql("comment", ["comment_id", "userid", "p_comment_id", "content",
                                        "addtime", "other_id", "praise_count", "reply_count"])
FAVORITES_EVENTS = _typed_sql("favorites", ["id", "course_id", "userid", "add_time"])
PRAISE_EVENTS = _typed_sql("praise", ["id", "userid", "target_id", "type", "add_time"])
ERROR_EVENTS = _typed_sql("error", ["errorBrief", "errorDetail"])

# ---------------------------------------------------------------- device queries

DEVICE_DAILY = _q(*_LOG, LAUNCHES, DEVICE_DAILY_ALL, body="""
    SELECT * FROM device_daily WHERE dt = (SELECT d FROM p)""")

DEVICE_TOPIC_Q = _q(*_DEVICE, body="SELECT * FROM device_topic")

ACTIVE_DEVICES = _q(*_DEVICE, body="""
    SELECT d AS dt,
      count(*) FILTER (WHERE login_date_last = d)::BIGINT AS day_count,
      count(*) FILTER (WHERE login_date_last BETWEEN date_trunc('week', d)::DATE
                                                 AND date_trunc('week', d)::DATE + 6)::BIGINT
        AS wk_count,
      count(*) FILTER (WHERE date_trunc('month', login_date_last) = date_trunc('month', d))::BIGINT
        AS mn_count,
      CASE WHEN dayofweek(d) = 0 THEN 'Y' ELSE 'N' END AS is_weekend,
      CASE WHEN last_day(d) = d THEN 'Y' ELSE 'N' END AS is_monthend
    FROM p LEFT JOIN device_topic ON true GROUP BY d""")

NEW_DEVICES = _q(*_DEVICE, body="""
    SELECT d AS dt, d AS create_date,
      count(*) FILTER (WHERE login_date_first = d)::BIGINT AS new_mid_count
    FROM p LEFT JOIN device_topic ON true GROUP BY d""")

SILENT_DEVICES = _q(*_DEVICE, body="""
    SELECT d AS dt,
      count(*) FILTER (WHERE login_date_first = login_date_last
                         AND login_date_last <= d - 7)::BIGINT AS silent_count
    FROM p LEFT JOIN device_topic ON true GROUP BY d""")

CHURNED_DEVICES = _q(*_DEVICE, body="""
    SELECT d AS dt, count(*) FILTER (WHERE login_date_last <= d - 7)::BIGINT AS wastage_count
    FROM p LEFT JOIN device_topic ON true GROUP BY d""")

DEVICE_RETENTION = _q(*_DEVICE, body="""
    SELECT p.d AS dt, (p.d - lags.n)::DATE AS create_date, lags.n::BIGINT AS retention_day,
      count(*) FILTER (WHERE t.login_date_last = p.d)::BIGINT AS retention_count,
      count(t.login_date_first)::BIGINT AS new_mid_count,
      (count(*) FILTER (WHERE t.login_date_last = p.d))::DOUBLE * 100.0::DOUBLE
        / nullif(count(t.login_date_first), 0)::DOUBLE AS retention_ratio
    FROM p CROSS JOIN (VALUES (1), (2), (3)) lags(n)
      LEFT JOIN device_topic t ON t.login_date_first = p.d - lags.n
    GROUP BY p.d, lags.n""")

RETURNING_DEVICES = _q(*_DEVICE, body="""
    , wk AS (SELECT d, date_trunc('week', d)::DATE AS w FROM p),
    last_week AS (SELECT DISTINCT mid_id FROM device_daily, wk WHERE dt BETWEEN w - 7 AND w - 1)
    SELECT d AS dt, strftime(w, '%Y-%m-%d') || '_' || strftime(w + 6, '%Y-%m-%d') AS wk_dt,
      (SELECT count(*) FROM device_topic t
       WHERE t.login_date_last >= wk.w AND t.login_date_first < wk.w
         AND NOT EXISTS (SELECT 1 FROM last_week x
                         WHERE x.mid_id IS NOT DISTINCT FROM t.mid_id))::BIGINT AS back_count
    FROM wk""")

CONSECUTIVE_WEEKS = _q(*_LOG, LAUNCHES, DEVICE_DAILY_ALL, body="""
    , w AS (SELECT d, date_trunc('week', d)::DATE AS w FROM p)
    SELECT d AS dt,
      strftime(w - 14, '%Y-%m-%d') || '_' || strftime(w + 6, '%Y-%m-%d') AS wk_dt,
      (SELECT count(*) FROM (
         SELECT mid_id FROM device_daily, w
         WHERE dt BETWEEN w.w - 14 AND w.d
         GROUP BY mid_id
         HAVING count(DISTINCT (dt - (w.w - 14)) // 7) = 3))::BIGINT AS continuity_count
    FROM w""")

CONSECUTIVE_DAYS = _q(*_LOG, LAUNCHES, DEVICE_DAILY_ALL, body="""
    SELECT d AS dt, strftime(d - 6, '%Y-%m-%d') || '_' || strftime(d, '%Y-%m-%d') AS wk_dt,
      (SELECT count(DISTINCT a.mid_id)
              + coalesce(max(CASE WHEN a.mid_id IS NULL THEN 1 ELSE 0 END), 0)
       FROM device_daily a
       WHERE a.dt BETWEEN p.d - 6 AND p.d - 2
         AND EXISTS (SELECT 1 FROM device_daily b WHERE b.mid_id IS NOT DISTINCT FROM a.mid_id
                       AND b.dt = a.dt + 1)
         AND EXISTS (SELECT 1 FROM device_daily c WHERE c.mid_id IS NOT DISTINCT FROM a.mid_id
                       AND c.dt = a.dt + 2))::BIGINT AS continuity_count
    FROM p""")

# ---------------------------------------------------------------- shop summaries

_USER = (*_LOG, LAUNCHES, USER_DAILY_ALL)
_SKU = (DAY, SKU_DAILY_ALL)

USER_DAILY = _q(*_USER, body="SELECT * FROM user_daily WHERE dt = (SELECT d FROM p)")

SKU_DAILY = _q(*_SKU, body="SELECT * FROM sku_daily WHERE dt = (SELECT d FROM p)")

COUPON_DAILY = _q(DAY, body="""
    SELECT coupon_id,
      count(DISTINCT id) FILTER (WHERE get_time::DATE = dt)::BIGINT AS get_count,
      count(DISTINCT id) FILTER (WHERE using_time::DATE = dt)::BIGINT AS using_count,
      count(DISTINCT id) FILTER (WHERE used_time::DATE = dt)::BIGINT AS used_count,
      dt
    FROM coupon_use WHERE dt = (SELECT d FROM p) GROUP BY coupon_id, dt""")

USER_HISTORY_ALL = """history AS (
  SELECT id, name, birthday, gender, email, user_level, create_time, operate_time,
    dt AS start_date,
    coalesce(lead(dt) OVER (PARTITION BY id ORDER BY dt) - 1, DATE '9999-12-31') AS end_date
  FROM (SELECT DISTINCT ON (id, dt) * FROM user_info WHERE dt <= (SELECT d FROM p)))"""

USER_HISTORY = _q(DAY, USER_HISTORY_ALL, body="SELECT * FROM history")

SALE_DETAIL_DAILY = _q(DAY, USER_HISTORY_ALL, body="""
    , bought AS (
      SELECT user_id, sku_id, sum(sku_num)::BIGINT AS sku_num, count(*)::BIGINT AS order_count,
        sum(order_price * sku_num)::DECIMAL(38,2) AS order_amount
      FROM (SELECT DISTINCT ON (id) * FROM order_detail WHERE dt = (SELECT d FROM p))
      GROUP BY user_id, sku_id)
    SELECT b.user_id, b.sku_id, h.gender AS user_gender, h.user_level,
      (CASE WHEN day(p.d) = day(h.birthday)
                 OR (p.d = last_day(p.d) AND h.birthday = last_day(h.birthday))
            THEN (year(p.d) - year(h.birthday)) * 12 + month(p.d) - month(h.birthday)
            ELSE ((year(p.d) - year(h.birthday)) * 12 + month(p.d) - month(h.birthday))::DOUBLE
                 + ((day(p.d) - day(h.birthday)) * 86400)::DOUBLE / 2678400.0::DOUBLE
            END::DOUBLE / 12.0::DOUBLE) AS user_age,
      s.price AS sku_price, s.sku_name, s.tm_id AS sku_tm_id,
      s.category3_id AS sku_category3_id, s.spu_id,
      b.sku_num, b.order_count, b.order_amount, p.d AS dt
    FROM bought b CROSS JOIN p
      JOIN history h ON h.id = b.user_id AND p.d BETWEEN h.start_date AND h.end_date
      JOIN (SELECT DISTINCT ON (id) * FROM sku_info WHERE dt = (SELECT d FROM p)) s
        ON s.id = b.sku_id""")

# ---------------------------------------------------------------- topics

USER_TOPIC_Q = _q(*_USER, USER_TOPIC, body="SELECT * FROM user_topic")

SKU_TOPIC_Q = _q(*_SKU, SKU_TOPIC, body="SELECT * FROM sku_topic")

COUPON_TOPIC = _q(DAY, body="""
    , daily AS (
      SELECT coupon_id, dt,
        count(DISTINCT id) FILTER (WHERE get_time::DATE = dt) AS g,
        count(DISTINCT id) FILTER (WHERE using_time::DATE = dt) AS u,
        count(DISTINCT id) FILTER (WHERE used_time::DATE = dt) AS x
      FROM coupon_use WHERE dt <= (SELECT d FROM p) GROUP BY coupon_id, dt)
    SELECT coupon_id,
      coalesce(sum(g) FILTER (WHERE dt = (SELECT d FROM p)), 0)::BIGINT AS get_day_count,
      coalesce(sum(u) FILTER (WHERE dt = (SELECT d FROM p)), 0)::BIGINT AS using_day_count,
      coalesce(sum(x) FILTER (WHERE dt = (SELECT d FROM p)), 0)::BIGINT AS used_day_count,
      sum(g)::BIGINT AS get_count, sum(u)::BIGINT AS using_count, sum(x)::BIGINT AS used_count,
      (SELECT d FROM p) AS dt
    FROM daily GROUP BY coupon_id""")

# ---------------------------------------------------------------- member and sales reports

MEMBER_SUMMARY = _q(*_USER, USER_TOPIC, body="""
    SELECT d AS dt,
      count(*) FILTER (WHERE login_date_last = d)::BIGINT AS day_users,
      count(*) FILTER (WHERE login_date_first = d)::BIGINT AS day_new_users,
      count(*) FILTER (WHERE payment_date_first = d)::BIGINT AS day_new_payment_users,
      count(*) FILTER (WHERE payment_count > 0)::BIGINT AS payment_users,
      count(user_id)::BIGINT AS users,
      (count(*) FILTER (WHERE login_date_last = d))::DOUBLE / nullif(count(user_id), 0)
        AS day_users2users,
      (count(*) FILTER (WHERE payment_count > 0))::DOUBLE / nullif(count(user_id), 0)
        AS payment_users2users,
      (count(*) FILTER (WHERE login_date_first = d))::DOUBLE
        / nullif(count(*) FILTER (WHERE login_date_last = d), 0) AS day_new_users2users
    FROM p LEFT JOIN user_topic ON true GROUP BY d""")

CONVERSION_FUNNEL = _q(*_DEVICE, USER_DAILY_ALL, body="""
    , v AS (SELECT count(*) FILTER (WHERE login_date_last = (SELECT d FROM p)) AS visitors
            FROM device_topic),
    u AS (SELECT count(*) FILTER (WHERE cart_count > 0) AS carts,
                 count(*) FILTER (WHERE order_count > 0) AS orders,
                 count(*) FILTER (WHERE payment_count > 0) AS payments
          FROM user_daily WHERE dt = (SELECT d FROM p))
    SELECT p.d AS dt, visitors::BIGINT AS total_visitor_m_count, carts::BIGINT AS cart_u_count,
      carts::DOUBLE * 100.0::DOUBLE / nullif(visitors, 0)::DOUBLE AS visitor2cart_convert_ratio,
      orders::BIGINT AS order_u_count,
      orders::DOUBLE * 100.0::DOUBLE / nullif(carts, 0)::DOUBLE AS cart2order_convert_ratio,
      payments::BIGINT AS payment_u_count,
      payments::DOUBLE * 100.0::DOUBLE / nullif(orders, 0)::DOUBLE AS order2payment_convert_ratio
    FROM p, v, u""")

PRODUCT_COUNTS = _q(*_SKU, SKU_TOPIC, body="""
    SELECT (SELECT d FROM p) AS dt, count(*)::BIGINT AS sku_num,
      (count(DISTINCT spu_id)
        + coalesce(max(CASE WHEN spu_id IS NULL THEN 1 ELSE 0 END), 0))::BIGINT
        AS spu_num
    FROM sku_topic""")


def _top(measure_sql: str, name: str, source: str, cast: str) -> str:
    return _q(*_SKU, *([SKU_TOPIC] if source == "sku_topic" else [SKU_DAILY_D]), body=f"""
        SELECT (SELECT d FROM p) AS dt, sku_id, ({measure_sql})::{cast} AS {name}
        FROM {source}
        ORDER BY {name} DESC NULLS LAST, sku_id
        LIMIT 10""")


TOP_SALES = _top("payment_amount", "payment_amount", "sku_day", "DECIMAL(38,2)")
TOP_FAVORITED = _top("favor_count", "favor_count", "sku_day", "BIGINT")
TOP_CARTED = _top("cart_num", "cart_num", "sku_day", "BIGINT")
TOP_REFUND_RATE = _top("refund_last_30d_count::DOUBLE * 100.0::DOUBLE"
                       " / nullif(payment_last_30d_count, 0)::DOUBLE",
                       "refund_ratio", "sku_topic", "DOUBLE")
TOP_BAD_REVIEWS = _top(
    "appraise_bad_count::DOUBLE * 100.0::DOUBLE / nullif(appraise_good_count + appraise_mid_count"
    " + appraise_bad_count + appraise_default_count, 0)::DOUBLE",
    "appraise_bad_ratio", "sku_day", "DOUBLE")

ORDER_SUMMARY = _q(*_USER, body="""
    SELECT p.d AS dt, coalesce(sum(order_count), 0)::BIGINT AS order_count,
      coalesce(sum(order_amount), 0)::DECIMAL(38,2) AS order_amount,
      count(*) FILTER (WHERE order_count > 0)::BIGINT AS order_users
    FROM p LEFT JOIN user_daily u ON u.dt = p.d GROUP BY p.d""")

MERGED_ORDERS = """qualifying AS (
  SELECT o.*, m.create_time AS m_create, m.payment_time AS m_payment
  FROM (SELECT DISTINCT ON (dt, id) * FROM order_info WHERE dt <= (SELECT d FROM p)) o
  JOIN (SELECT dt, order_id,
          max(operate_time) FILTER (WHERE order_status = '1001') AS create_time,
          max(operate_time) FILTER (WHERE order_status = '1002') AS payment_time
        FROM order_status_log WHERE dt <= (SELECT d FROM p) GROUP BY dt, order_id) m
    ON m.order_id = o.id AND m.dt = o.dt),
merged AS (
  SELECT id, arg_max(m_create, dt) FILTER (WHERE m_create IS NOT NULL) AS create_time,
    arg_max(m_payment, dt) FILTER (WHERE m_payment IS NOT NULL) AS payment_time
  FROM qualifying GROUP BY id)"""

PAYMENT_SUMMARY = _q(*_USER, SKU_DAILY_ALL, MERGED_ORDERS, body="""
    SELECT p.d AS dt,
      (SELECT coalesce(sum(payment_count), 0) FROM user_daily WHERE dt = p.d)::BIGINT
        AS payment_count,
      (SELECT coalesce(sum(payment_amount), 0) FROM user_daily WHERE dt = p.d)::DECIMAL(38,2)
        AS payment_amount,
      (SELECT count(*) FROM user_daily WHERE dt = p.d AND payment_count > 0)::BIGINT
        AS payment_user_count,
      (SELECT count(*) FROM sku_daily WHERE dt = p.d AND payment_count > 0)::BIGINT
        AS payment_sku_count,
      (SELECT avg(epoch(payment_time) - epoch(create_time)) / 60 FROM merged
       WHERE create_time >= p.d AND create_time < p.d + 1
         AND payment_time < p.d + 1)::DOUBLE AS payment_avg_time
    FROM p""")

# ---------------------------------------------------------------- extracts and detail

EXTRACT_NEW_ROWS = _q(DAY, body="""
    SELECT DISTINCT * FROM (
      SELECT 'order_status_log' AS table_name, id, operate_time AS event_time
      FROM order_status_log, p WHERE operate_time >= p.d AND operate_time < p.d + 1
      UNION ALL
      SELECT 'payment_info', id, payment_time
      FROM payment_info, p WHERE payment_time >= p.d AND payment_time < p.d + 1
      UNION ALL
      SELECT 'order_refund_info', id, create_time
      FROM order_refund_info, p WHERE create_time >= p.d AND create_time < p.d + 1
      UNION ALL
      SELECT 'comment_info', id, create_time
      FROM comment_info, p WHERE create_time >= p.d AND create_time < p.d + 1)""")


def _changed(table: str, cols: list[str]) -> str:
    on_day = [f"CASE WHEN {c} >= p.d AND {c} < p.d + 1 THEN {c} END" for c in cols]
    return (f"SELECT '{table}' AS table_name, id, greatest({', '.join(on_day)}) AS changed_time "
            f"FROM (SELECT DISTINCT ON (id) * FROM {table} WHERE dt <= (SELECT d FROM p) "
            f"ORDER BY id, dt DESC) s, p "
            f"WHERE greatest({', '.join(on_day)}) IS NOT NULL")


EXTRACT_CHANGED_ROWS = _q(DAY, body="\nUNION ALL\n".join([
    _changed("order_info", ["create_time", "operate_time"]),
    _changed("user_info", ["create_time", "operate_time"]),
    _changed("coupon_use", ["get_time", "using_time", "used_time"])]))

EXTRACT_ORDER_LINES = _q(DAY, body="""
    SELECT l.id, l.order_id, o.user_id, l.sku_id, l.sku_name, l.order_price, l.sku_num,
      l.create_time
    FROM (SELECT DISTINCT ON (id) * FROM order_detail, p
          WHERE create_time >= p.d AND create_time < p.d + 1) l
    JOIN (SELECT id, max(user_id) AS user_id FROM order_info
          WHERE dt <= (SELECT d FROM p) GROUP BY id) o ON o.id = l.order_id""")

FACT_ORDER_DETAIL = _q(DAY, body="""
    SELECT l.id, l.order_id, l.user_id, l.sku_id, l.sku_name, l.order_price, l.sku_num,
      l.create_time, o.province_id, (l.order_price * l.sku_num)::DECIMAL(16,2) AS total_amount,
      l.dt
    FROM (SELECT DISTINCT ON (id) * FROM order_detail WHERE dt = (SELECT d FROM p)) l
    JOIN (SELECT DISTINCT ON (id) * FROM order_info WHERE dt = (SELECT d FROM p)) o
      ON o.id = l.order_id""")

FACT_PAYMENT = _q(DAY, body="""
    SELECT y.id, y.out_trade_no, y.order_id, y.user_id, y.alipay_trade_no,
      y.total_amount AS payment_amount, y.subject, y.payment_type, y.payment_time,
      o.province_id, y.dt
    FROM (SELECT DISTINCT ON (id) * FROM payment_info WHERE dt = (SELECT d FROM p)) y
    JOIN (SELECT DISTINCT ON (id) * FROM order_info WHERE dt = (SELECT d FROM p)) o
      ON o.id = y.order_id""")

FACT_REFUND = _q(DAY, body="""
    SELECT DISTINCT ON (id) id, user_id, order_id, sku_id, refund_type, refund_num,
      refund_amount, refund_reason_type, create_time, dt
    FROM order_refund_info WHERE dt = (SELECT d FROM p)""")

FACT_REVIEW = _q(DAY, body="""
    SELECT DISTINCT ON (id) id, user_id, sku_id, spu_id, order_id, appraise, create_time, dt
    FROM comment_info WHERE dt = (SELECT d FROM p)""")

FACT_CART_SNAPSHOT = _q(DAY, body="""
    SELECT id, user_id, sku_id, cart_price, sku_num, sku_name, create_time, operate_time,
      is_ordered, order_time, dt
    FROM cart_info WHERE dt = (SELECT d FROM p)""")

FACT_FAVORITE_SNAPSHOT = _q(DAY, body="""
    SELECT id, user_id, sku_id, spu_id, is_cancel, create_time, cancel_time, dt
    FROM favor_info WHERE dt = (SELECT d FROM p)""")

ORDER_MILESTONES = _q(DAY, body="""
    SELECT order_id,
      max(operate_time) FILTER (WHERE order_status = '1001') AS create_time,
      max(operate_time) FILTER (WHERE order_status = '1002') AS payment_time,
      max(operate_time) FILTER (WHERE order_status = '1003') AS cancel_time,
      max(operate_time) FILTER (WHERE order_status = '1004') AS finish_time,
      max(operate_time) FILTER (WHERE order_status = '1005') AS refund_time,
      max(operate_time) FILTER (WHERE order_status = '1006') AS refund_finish_time
    FROM order_status_log WHERE dt = (SELECT d FROM p) GROUP BY order_id""")

_coupon_cols = ["coupon_id", "user_id", "order_id", "coupon_status", "get_time", "using_time",
                "used_time"]
MERGE_COUPON_USE = _q(DAY, body="""
    SELECT id, """ + ",\n      ".join(
    f"arg_max({c}, dt) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _coupon_cols) + """,
      (arg_max(get_time, dt) FILTER (WHERE get_time IS NOT NULL))::DATE AS part_date
    FROM coupon_use WHERE dt <= (SELECT d FROM p) GROUP BY id""")

_order_attrs = ["order_status", "user_id", "out_trade_no", "province_id", "final_total_amount",
                "benefit_reduce_amount", "original_total_amount", "feight_fee"]
_milestones = [("1001", "create_time"), ("1002", "payment_time"), ("1003", "cancel_time"),
               ("1004", "finish_time"), ("1005", "refund_time"), ("1006", "refund_finish_time")]
MERGE_ORDERS = _q(DAY, """q AS (
  SELECT o.*, o.create_time AS own_create, """ + ", ".join(
    f"m.{n} AS m_{n}" for _, n in _milestones) + """
  FROM (SELECT DISTINCT ON (dt, id) * FROM order_info WHERE dt <= (SELECT d FROM p)) o
  JOIN (SELECT dt, order_id, """ + ", ".join(
    f"max(operate_time) FILTER (WHERE order_status = '{c}') AS {n}" for c, n in _milestones)
    + """
        FROM order_status_log WHERE dt <= (SELECT d FROM p) GROUP BY dt, order_id) m
    ON m.order_id = o.id AND m.dt = o.dt)""", body="""
    SELECT id, """ + ",\n      ".join(
    [f"arg_max({c}, dt) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _order_attrs]
    + [f"arg_max(m_{n}, dt) FILTER (WHERE m_{n} IS NOT NULL) AS {n}" for _, n in _milestones])
    + """,
      coalesce(arg_max(m_create_time, dt) FILTER (WHERE m_create_time IS NOT NULL),
               arg_max(own_create, dt))::DATE AS part_date
    FROM q GROUP BY id""")

# Query name -> reference SQL.
REFERENCE_SQL = {
    "clean_log_lines": CLEAN_LOG_LINES,
    "route_log_lines": ROUTE_LOG_LINES,
    "parse_launches": PARSE_LAUNCHES,
    "parse_envelopes": PARSE_ENVELOPES,
    "explode_events": EXPLODE_EVENTS,
    "display_events": DISPLAY_EVENTS,
    "newsdetail_events": NEWSDETAIL_EVENTS,
    "loading_events": LOADING_EVENTS,
    "ad_events": AD_EVENTS,
    "notification_events": NOTIFICATION_EVENTS,
    "background_events": BACKGROUND_EVENTS,
    "comment_events": COMMENT_EVENTS,
    "favorites_events": FAVORITES_EVENTS,
    "praise_events": PRAISE_EVENTS,
    "error_events": ERROR_EVENTS,
    "device_daily": DEVICE_DAILY,
    "device_topic": DEVICE_TOPIC_Q,
    "active_devices": ACTIVE_DEVICES,
    "new_devices": NEW_DEVICES,
    "silent_devices": SILENT_DEVICES,
    "churned_devices": CHURNED_DEVICES,
    "device_retention": DEVICE_RETENTION,
    "returning_devices": RETURNING_DEVICES,
    "consecutive_weeks": CONSECUTIVE_WEEKS,
    "consecutive_days": CONSECUTIVE_DAYS,
    "user_daily": USER_DAILY,
    "sku_daily": SKU_DAILY,
    "coupon_daily": COUPON_DAILY,
    "sale_detail_daily": SALE_DETAIL_DAILY,
    "user_history": USER_HISTORY,
    "user_topic": USER_TOPIC_Q,
    "sku_topic": SKU_TOPIC_Q,
    "coupon_topic": COUPON_TOPIC,
    "member_summary": MEMBER_SUMMARY,
    "conversion_funnel": CONVERSION_FUNNEL,
    "product_counts": PRODUCT_COUNTS,
    "top_sales": TOP_SALES,
    "top_favorited": TOP_FAVORITED,
    "top_carted": TOP_CARTED,
    "top_refund_rate": TOP_REFUND_RATE,
    "top_bad_reviews": TOP_BAD_REVIEWS,
    "order_summary": ORDER_SUMMARY,
    "payment_summary": PAYMENT_SUMMARY,
    "extract_new_rows": EXTRACT_NEW_ROWS,
    "extract_changed_rows": EXTRACT_CHANGED_ROWS,
    "extract_order_lines": EXTRACT_ORDER_LINES,
    "fact_order_detail": FACT_ORDER_DETAIL,
    "fact_payment": FACT_PAYMENT,
    "fact_refund": FACT_REFUND,
    "fact_review": FACT_REVIEW,
    "fact_cart_snapshot": FACT_CART_SNAPSHOT,
    "fact_favorite_snapshot": FACT_FAVORITE_SNAPSHOT,
    "order_milestones": ORDER_MILESTONES,
    "merge_coupon_use": MERGE_COUPON_USE,
    "merge_orders": MERGE_ORDERS,
}

# ---------------------------------------------------------------- multi-day and stage results

CALENDAR = ("cal AS (SELECT unnest(generate_series((SELECT min(dt) FROM app_log), "
            "(SELECT max(dt) FROM app_log), INTERVAL 1 DAY))::DATE AS d)")

# Every device's state as of every landed day, by brute force over the calendar.
DEVICE_STATE = """state AS (
  SELECT c.d, date_trunc('week', c.d)::DATE AS w, x.mid_id,
    min(x.dt) AS first, max(x.dt) AS last,
    count(*) FILTER (WHERE x.dt BETWEEN date_trunc('week', c.d)::DATE - 7
                                    AND date_trunc('week', c.d)::DATE - 1) AS last_week_days,
    count(DISTINCT (x.dt - (date_trunc('week', c.d)::DATE - 14)) // 7)
      FILTER (WHERE x.dt >= date_trunc('week', c.d)::DATE - 14) AS recent_weeks,
    list(x.dt) FILTER (WHERE x.dt >= c.d - 6) AS span
  FROM cal c JOIN device_daily x ON x.dt <= c.d
  GROUP BY c.d, x.mid_id)"""

_RANGE_SELECT = """
    SELECT c.d AS dt,
      count(s.d) FILTER (WHERE s.last = c.d)::BIGINT AS day_count,
      count(s.d) FILTER (WHERE s.last BETWEEN s.w AND s.w + 6)::BIGINT AS wk_count,
      count(s.d) FILTER (WHERE date_trunc('month', s.last) = date_trunc('month', c.d))::BIGINT
        AS mn_count,
      count(s.d) FILTER (WHERE s.first = c.d)::BIGINT AS new_mid_count,
      count(s.d) FILTER (WHERE s.first = s.last AND s.last <= c.d - 7)::BIGINT AS silent_count,
      count(s.d) FILTER (WHERE s.last >= s.w AND s.first < s.w AND s.last_week_days = 0)::BIGINT
        AS back_count,
      count(s.d) FILTER (WHERE s.last <= c.d - 7)::BIGINT AS wastage_count,
      count(s.d) FILTER (WHERE s.recent_weeks = 3)::BIGINT AS week_continuity_count,
      count(s.d) FILTER (WHERE len(list_filter(s.span, lambda t: list_contains(s.span, t - 1)
                                               AND list_contains(s.span, t - 2))) > 0)::BIGINT
        AS day_continuity_count,
      count(s.d) FILTER (WHERE s.first = c.d - 1 AND s.last = c.d)::BIGINT AS retained_1d,
      count(s.d) FILTER (WHERE s.first = c.d - 2 AND s.last = c.d)::BIGINT AS retained_2d,
      count(s.d) FILTER (WHERE s.first = c.d - 3 AND s.last = c.d)::BIGINT AS retained_3d
    FROM cal c LEFT JOIN state s ON s.d = c.d
    GROUP BY c.d"""

DEVICE_REPORTS_RANGE = _q(*_LOG, LAUNCHES, DEVICE_DAILY_ALL, CALENDAR, DEVICE_STATE,
                          body=_RANGE_SELECT)

_ACTIVE_ROWS = """
    SELECT dt, day_count, wk_count, mn_count,
      CASE WHEN dayofweek(dt) = 0 THEN 'Y' ELSE 'N' END AS is_weekend,
      CASE WHEN last_day(dt) = dt THEN 'Y' ELSE 'N' END AS is_monthend
    FROM ranged"""


def _ranged(where: str) -> str:
    return _q(*_LOG, LAUNCHES, DEVICE_DAILY_ALL, CALENDAR, DEVICE_STATE,
              "ranged AS (" + textwrap.dedent(_RANGE_SELECT).strip() + ")",
              body=_ACTIVE_ROWS + " " + where)


# The export target ends up holding the active-devices row of every landed day.
REPORT_EXPORT = _ranged("")
DAILY_RUN = _ranged("WHERE dt = (SELECT d FROM p)")
BACKFILL_DAYS = _ranged("")


def _counts(*pairs: tuple[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}))::BIGINT AS rows"
        for name, sql in pairs)


TOPIC_COUNTS = _q(*_LOG, LAUNCHES, DEVICE_DAILY_ALL, DEVICE_TOPIC, USER_DAILY_ALL, USER_TOPIC,
                  SKU_DAILY_ALL, SKU_TOPIC, body=_counts(
                      ("device_topic", "SELECT * FROM device_topic"),
                      ("user_topic", "SELECT * FROM user_topic"),
                      ("sku_topic", "SELECT * FROM sku_topic"),
                      ("coupon_topic", "SELECT DISTINCT coupon_id FROM coupon_use "
                                       "WHERE dt <= (SELECT d FROM p)")))

SUMMARY_COUNTS = _q(*_LOG, LAUNCHES, DEVICE_DAILY_ALL, USER_DAILY_ALL, SKU_DAILY_ALL,
                    body=_counts(
                        ("device_daily", "SELECT * FROM device_daily WHERE dt = (SELECT d FROM p)"),
                        ("user_daily", "SELECT * FROM user_daily WHERE dt = (SELECT d FROM p)"),
                        ("sku_daily", "SELECT * FROM sku_daily WHERE dt = (SELECT d FROM p)"),
                        ("coupon_daily", "SELECT DISTINCT coupon_id FROM coupon_use "
                                         "WHERE dt = (SELECT d FROM p)"),
                        ("sale_detail_daily", SALE_DETAIL_DAILY.strip())))

_EXTRACT_NAMES = ["order_info", "order_status_log", "order_detail", "payment_info",
                  "order_refund_info", "comment_info", "cart_info", "favor_info", "coupon_use",
                  "user_info", "sku_info"]
SHOP_EXTRACT_COUNTS = _q(DAY, body=_counts(
    *[(n, f"SELECT * FROM {n} WHERE dt = (SELECT d FROM p)") for n in _EXTRACT_NAMES]))

_EVENT_NAMES = [("display", "display_events"), ("newsdetail", "newsdetail_events"),
                ("loading", "loading_events"), ("ad", "ad_events"),
                ("notification", "notification_events"),
                ("active_background", "background_events"), ("comment", "comment_events"),
                ("favorites", "favorites_events"), ("praise", "praise_events"),
                ("error", "error_events")]
LOG_DETAIL_COUNTS = _q(*_LOG, LAUNCHES, ENVELOPES, BASE_EVENTS, body=_counts(
    ("parse_launches", "SELECT * FROM launches WHERE dt = (SELECT d FROM p)"),
    ("explode_events", "SELECT * FROM base_events WHERE dt = (SELECT d FROM p)"),
    *[(t, f"SELECT * FROM base_events WHERE dt = (SELECT d FROM p) AND event_name = '{e}'")
      for e, t in _EVENT_NAMES]))

REFERENCE_SQL.update({
    "device_reports_range": DEVICE_REPORTS_RANGE,
    "report_export": REPORT_EXPORT,
    "daily_run": DAILY_RUN,
    "backfill_days": BACKFILL_DAYS,
    "topic_day": TOPIC_COUNTS,
    "topic_bootstrap": TOPIC_COUNTS,
    "shop_extract_day": SHOP_EXTRACT_COUNTS,
    "log_detail_day": LOG_DETAIL_COUNTS,
    "summary_day": SUMMARY_COUNTS,
})

LOG_QUALITY_DAILY = _q(*_LOG, body="""
    SELECT dt, count(*)::BIGINT AS lines,
      count(*) FILTER (WHERE kind = 'launch')::BIGINT AS kept_launches,
      count(*) FILTER (WHERE kind = 'event')::BIGINT AS kept_envelopes,
      count(*) FILTER (WHERE kind IS NULL)::BIGINT AS dropped_lines,
      count(*) FILTER (WHERE kind = 'launch' AND NOT launch_ok)::BIGINT AS bad_launch_json,
      count(*) FILTER (WHERE kind = 'event' AND jbody IS NULL)::BIGINT AS bad_envelope_json,
      coalesce(sum(len(et)), 0)::BIGINT AS event_elements,
      coalesce(sum(len(list_filter(et, lambda e: json_type(e) = 'OBJECT'
                                   AND json_extract_string(e, '$.en') IS NOT NULL
                                   AND json_extract(e, '$.kv') IS NOT NULL))), 0)::BIGINT
        AS events
    FROM (
      SELECT dt, kind, launch_ok, jbody,
        CASE WHEN json_type(jbody, '$.et') = 'ARRAY' THEN json_extract(jbody, '$.et[*]') END AS et
      FROM (
        SELECT dt, kind, json_valid(trimmed) AS launch_ok,
          CASE WHEN kind = 'event' AND json_valid(body) THEN body END AS jbody
        FROM kinds WHERE dt <= (SELECT d FROM p)))
    GROUP BY dt""")

REFERENCE_SQL["log_quality_daily"] = LOG_QUALITY_DAILY

SHOP_DETAIL_COUNTS = _q(DAY, body=_counts(
    ("fact_order_detail", FACT_ORDER_DETAIL.strip()),
    ("fact_payment", FACT_PAYMENT.strip()),
    ("fact_refund", FACT_REFUND.strip()),
    ("fact_review", FACT_REVIEW.strip()),
    ("fact_cart_snapshot", FACT_CART_SNAPSHOT.strip()),
    ("fact_favorite_snapshot", FACT_FAVORITE_SNAPSHOT.strip()),
    ("user_history", USER_HISTORY.strip()),
    ("merge_coupon_use", MERGE_COUPON_USE.strip()),
    ("merge_orders", MERGE_ORDERS.strip())))

_ONE_ROW = ["active_devices", "new_devices", "silent_devices", "returning_devices",
            "churned_devices", "consecutive_weeks", "consecutive_days", "member_summary",
            "conversion_funnel", "product_counts", "order_summary", "payment_summary"]
REPORT_COUNTS = _q(*_SKU, SKU_TOPIC, body="\nUNION ALL\n".join(
    [f"SELECT '{r}' AS table_name, 1::BIGINT AS rows" for r in _ONE_ROW]
    + ["SELECT 'device_retention' AS table_name, 3::BIGINT AS rows"]
    + [f"SELECT '{r}' AS table_name, least(10, (SELECT count(*) FROM sku_daily "
       f"WHERE dt = (SELECT d FROM p)))::BIGINT AS rows"
       for r in ("top_sales", "top_favorited", "top_carted", "top_bad_reviews")]
    + ["SELECT 'top_refund_rate' AS table_name, "
       "least(10, (SELECT count(*) FROM sku_topic))::BIGINT AS rows"]))

REFERENCE_SQL.update({"shop_detail_day": SHOP_DETAIL_COUNTS, "report_day": REPORT_COUNTS})

# ---------------------------------------------------------------- catalogue, baskets, visits, reconciliation

_SKU_PARENTS = """
    (SELECT DISTINCT * FROM sku_info WHERE dt = (SELECT d FROM p)) s
    JOIN base_lookup t ON t.kind = 'base_trademark' AND t.id = s.tm_id AND t.dt = s.dt
    JOIN base_lookup u ON u.kind = 'spu_info' AND u.id = s.spu_id AND u.dt = s.dt
    JOIN base_lookup c3 ON c3.kind = 'base_category3' AND c3.id = s.category3_id AND c3.dt = s.dt
    JOIN base_lookup c2 ON c2.kind = 'base_category2' AND c2.id = c3.parent_id AND c2.dt = s.dt
    JOIN base_lookup c1 ON c1.kind = 'base_category1' AND c1.id = c2.parent_id AND c1.dt = s.dt"""

DIM_SKU = _q(DAY, body=f"""
    SELECT DISTINCT s.id, s.spu_id, s.price, s.sku_name, s.sku_desc, s.weight, s.tm_id, t.name AS tm_name,
      s.category3_id, c2.id AS category2_id, c1.id AS category1_id, c3.name AS category3_name,
      c2.name AS category2_name, c1.name AS category1_name, u.name AS spu_name, s.create_time, s.dt
    FROM {_SKU_PARENTS}""")

DIM_COUPON = _q(DAY, body="SELECT DISTINCT * FROM coupon_info WHERE dt = (SELECT d FROM p)")

DIM_ACTIVITY = _q(DAY, body="""
    SELECT id, activity_name, activity_type, start_time, end_time, create_time, r.condition_amount,
      r.condition_num, r.benefit_amount, r.benefit_discount, r.benefit_level, dt
    FROM (SELECT * EXCLUDE rules, unnest(CASE WHEN len(list_filter(rules, lambda x: x IS NOT NULL)) > 0
                                              THEN list_filter(rules, lambda x: x IS NOT NULL) ELSE [NULL] END) AS r
          FROM (SELECT DISTINCT * FROM activity_info WHERE dt = (SELECT d FROM p)))""")

_CAMPAIGN_ORDERS = """campaign_orders AS (
    SELECT l.activity_id, o.created, o.paid FROM (SELECT DISTINCT order_id, activity_id FROM activity_order
                                                  WHERE dt <= (SELECT d FROM p)) l
    JOIN (SELECT order_id, arg_max(t, dt) FILTER (order_status = '1001')::DATE AS created,
                 arg_max(t, dt) FILTER (order_status = '1002')::DATE AS paid
          FROM (SELECT order_id, order_status, dt, max(operate_time) AS t FROM order_status_log
                WHERE dt <= (SELECT d FROM p) GROUP BY ALL)
          GROUP BY order_id) o ON o.order_id = l.order_id),
    campaigns AS (SELECT DISTINCT id, activity_name, activity_type, start_time, end_time, create_time
                  FROM activity_info WHERE dt = (SELECT d FROM p))"""
_PAID_IN_TIME = "paid - created BETWEEN 0 AND 1"

ACTIVITY_DAILY = _q(DAY, _CAMPAIGN_ORDERS, body=f"""
    SELECT c.*, count(*) FILTER (created = (SELECT d FROM p)) AS order_count,
      count(*) FILTER (paid = (SELECT d FROM p) AND {_PAID_IN_TIME}) AS payment_count, (SELECT d FROM p) AS dt
    FROM campaigns c JOIN campaign_orders o ON o.activity_id = c.id
    WHERE created BETWEEN (SELECT d FROM p) - 1 AND (SELECT d FROM p) GROUP BY ALL""")

ACTIVITY_TOPIC = _q(DAY, _CAMPAIGN_ORDERS, body=f"""
    SELECT c.*, count(*) FILTER (created = (SELECT d FROM p)) AS order_day_count,
      count(*) FILTER (paid = (SELECT d FROM p) AND {_PAID_IN_TIME}) AS payment_day_count,
      count(*) AS order_count, count(*) FILTER ({_PAID_IN_TIME}) AS payment_count, (SELECT d FROM p) AS dt
    FROM campaigns c JOIN campaign_orders o ON o.activity_id = c.id WHERE created IS NOT NULL GROUP BY ALL""")

BOUGHT_TOGETHER = _q(DAY, body="""
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders, any_value(x.n) AS a_orders, any_value(y.n) AS b_orders,
      (count(*) * (SELECT count(DISTINCT order_id) FROM order_detail WHERE dt <= (SELECT d FROM p)))::DOUBLE
        / (any_value(x.n) * any_value(y.n))::DOUBLE AS lift
    FROM (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE dt <= (SELECT d FROM p)) a
    JOIN (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE dt <= (SELECT d FROM p)) b
      ON a.order_id = b.order_id AND a.sku_id < b.sku_id
    JOIN (SELECT sku_id, count(DISTINCT order_id) AS n FROM order_detail WHERE dt <= (SELECT d FROM p) GROUP BY 1) x
      ON x.sku_id = a.sku_id
    JOIN (SELECT sku_id, count(DISTINCT order_id) AS n FROM order_detail WHERE dt <= (SELECT d FROM p) GROUP BY 1) y
      ON y.sku_id = b.sku_id
    GROUP BY 1, 2""")

APP_SESSIONS = _q("kept AS (SELECT DISTINCT ON (line) * FROM app_log)",
                  LINE_KINDS.replace("FROM app_log", "FROM kept"), LAUNCHES, ENVELOPES, body="""
    SELECT mid_id, min(t) AS start_ms, max(t) AS end_ms, sum(l)::BIGINT AS launch_count,
      sum(e)::BIGINT AS envelope_count, sum(n)::BIGINT AS event_count
    FROM (SELECT *, sum(CASE WHEN t - before <= 1800000 THEN 0 ELSE 1 END) OVER (
                      PARTITION BY mid_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit
          FROM (SELECT *, lag(t) OVER (PARTITION BY mid_id ORDER BY t) AS before
                FROM (SELECT mid_id, app_time::BIGINT AS t, 1 AS l, 0 AS e, 0 AS n FROM launches
                      WHERE mid_id <> '' AND regexp_full_match(app_time, '[0-9]{13}')
                      UNION ALL
                      SELECT mid_id, app_time::BIGINT, 0, 1, et_count FROM envelopes
                      WHERE mid_id <> '' AND regexp_full_match(app_time, '[0-9]{13}'))))
    GROUP BY mid_id, visit""")

RECONCILE_DAY = _q(DAY, body=f"""
    SELECT *, (SELECT d FROM p) AS dt FROM (
      SELECT 'fact_order_detail' AS check_name, count(DISTINCT id) AS input_rows,
        count(DISTINCT id) FILTER (order_id NOT IN (SELECT id FROM order_info WHERE dt = (SELECT d FROM p))) AS lost_rows
      FROM order_detail WHERE dt = (SELECT d FROM p)
      UNION ALL
      SELECT 'fact_payment', count(*), count(*) FILTER (order_id NOT IN (SELECT id FROM order_info WHERE dt = (SELECT d FROM p)))
      FROM payment_info WHERE dt = (SELECT d FROM p)
      UNION ALL
      SELECT 'merge_orders', count(DISTINCT id),
        count(DISTINCT id) FILTER (id NOT IN (SELECT order_id FROM order_status_log WHERE dt = (SELECT d FROM p)))
      FROM order_info WHERE dt = (SELECT d FROM p)
      UNION ALL
      SELECT 'sale_detail_daily', count(DISTINCT id), count(DISTINCT id) FILTER (
        user_id NOT IN (SELECT id FROM user_info WHERE dt <= (SELECT d FROM p))
        OR sku_id NOT IN (SELECT id FROM sku_info WHERE dt = (SELECT d FROM p)))
      FROM order_detail WHERE dt = (SELECT d FROM p)
      UNION ALL
      SELECT 'dim_sku', count(DISTINCT id), count(DISTINCT id) FILTER (id NOT IN (SELECT s.id FROM {_SKU_PARENTS}))
      FROM sku_info WHERE dt = (SELECT d FROM p))""")

REFERENCE_SQL.update({
    "dim_sku": DIM_SKU, "dim_coupon": DIM_COUPON, "dim_activity": DIM_ACTIVITY, "activity_daily": ACTIVITY_DAILY,
    "activity_topic": ACTIVITY_TOPIC, "bought_together": BOUGHT_TOGETHER, "app_sessions": APP_SESSIONS,
    "reconcile_day": RECONCILE_DAY})

LIVE_PROVINCE_SALES = """
SELECT p.dt, o.province_id, any_value(n.name) AS province_name, any_value(r.name) AS region_name,
       count(*) AS payment_count, sum(p.total_amount)::DECIMAL(38,2) AS payment_amount
FROM payment_info p
JOIN (SELECT DISTINCT dt, id, province_id FROM order_info) o ON o.id = p.order_id AND o.dt = p.dt
LEFT JOIN (SELECT DISTINCT dt, id, name, parent_id FROM base_lookup WHERE kind = 'base_province') n
       ON n.id = o.province_id AND n.dt = p.dt
LEFT JOIN (SELECT DISTINCT dt, id, name FROM base_lookup WHERE kind = 'base_region') r ON r.id = n.parent_id AND r.dt = p.dt
GROUP BY p.dt, o.province_id
"""
REFERENCE_SQL["live_province_sales"] = LIVE_PROVINCE_SALES

CART_PRICE_AT_ORDER = """
SELECT l.*, c.id AS cart_id, c.t AS cart_time, c.cart_price, c.sku_num AS cart_num, l.order_price - c.cart_price AS price_change
FROM (SELECT DISTINCT id, order_id, user_id, sku_id, order_price, create_time FROM order_detail) l
LEFT JOIN (SELECT *, coalesce(operate_time, create_time) AS t FROM cart_info) c
       ON c.user_id = l.user_id AND c.sku_id = l.sku_id AND c.t <= l.create_time
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.t DESC NULLS LAST, c.id DESC, c.dt DESC) = 1
"""

ORDERED_FUNNEL = _q(LINE_KINDS, ENVELOPES, """steps AS (
    SELECT DISTINCT mid_id, ett::BIGINT AS t,
      CASE en WHEN 'display' THEN CASE kv->>'$.action' WHEN '1' THEN 1 WHEN '2' THEN 2 END
              WHEN 'newsdetail' THEN 3 WHEN 'favorites' THEN 4 END AS step,
      CASE en WHEN 'favorites' THEN kv->>'$.course_id' ELSE kv->>'$.goodsid' END AS product_id
    FROM (SELECT mid_id, e->>'$.en' AS en, e->>'$.ett' AS ett,
            CASE WHEN json_type(e, '$.kv') = 'VARCHAR' THEN json(e->>'$.kv') ELSE json_extract(e, '$.kv') END AS kv
          FROM (SELECT mid_id, unnest(et) AS e FROM envelopes) WHERE json_type(e) = 'OBJECT')
    WHERE mid_id <> '' AND regexp_full_match(ett, '[0-9]{13}'))""", body="""
    SELECT a.product_id, count(DISTINCT a.mid_id) AS shown, count(DISTINCT b.mid_id) AS clicked,
      count(DISTINCT c.mid_id) AS viewed, count(DISTINCT d.mid_id) AS favoured
    FROM steps a
    LEFT JOIN steps b ON b.step = 2 AND b.mid_id = a.mid_id AND b.product_id = a.product_id AND b.t > a.t
    LEFT JOIN steps c ON c.step = 3 AND c.mid_id = b.mid_id AND c.product_id = b.product_id AND c.t > b.t
    LEFT JOIN steps d ON d.step = 4 AND d.mid_id = c.mid_id AND d.product_id = c.product_id AND d.t > c.t
    WHERE a.step = 1 AND a.product_id <> '' GROUP BY 1""")

REFERENCE_SQL.update({"cart_price_at_order": CART_PRICE_AT_ORDER, "ordered_funnel": ORDERED_FUNNEL})

CAMPAIGN_PERFORMANCE = _q(DAY, LINE_KINDS.replace("app_log", "(SELECT line, max(dt) AS dt FROM app_log WHERE dt <= (SELECT d FROM p) GROUP BY line)"),
                          ENVELOPES, BASE_EVENTS, """ads AS (
    SELECT json_extract_string(event_json, '$.activityId') AS activity, json_extract_string(event_json, '$.action') AS action
    FROM base_events WHERE event_name = 'ad'),
  sales AS (
    SELECT l.activity_id, count(*) AS orders, count(m.payment_time) AS paid,
      sum(m.final_total_amount) FILTER (m.payment_time IS NOT NULL) AS amount,
      sum(m.benefit_reduce_amount) FILTER (m.payment_time IS NOT NULL) AS discount
    FROM (SELECT DISTINCT order_id, activity_id FROM activity_order WHERE dt <= (SELECT d FROM p)) l
    JOIN (SELECT o.id, max(s.operate_time) FILTER (s.order_status = '1002') AS payment_time,
                 arg_max(o.final_total_amount, o.dt) AS final_total_amount, arg_max(o.benefit_reduce_amount, o.dt) AS benefit_reduce_amount
          FROM order_info o JOIN order_status_log s ON s.order_id = o.id AND s.dt = o.dt
          WHERE o.dt <= (SELECT d FROM p) GROUP BY o.id) m ON m.id = l.order_id
    GROUP BY 1)""", body="""
    SELECT a.id, a.activity_name, coalesce(c.shown, 0) AS shown_count, coalesce(c.clicked, 0) AS clicked_count,
      c.clicked::DOUBLE / nullif(c.shown, 0) AS click_rate, coalesce(s.orders, 0) AS order_count, coalesce(s.paid, 0) AS paid_count,
      coalesce(s.amount, 0)::DECIMAL(38,2) AS paid_amount, coalesce(s.discount, 0)::DECIMAL(38,2) AS discount_amount, a.dt
    FROM (SELECT DISTINCT id, activity_name, dt FROM activity_info WHERE dt = (SELECT d FROM p)) a
    LEFT JOIN (SELECT activity, count(*) FILTER (action = '1') AS shown, count(*) FILTER (action = '2') AS clicked
               FROM ads GROUP BY 1) c ON c.activity = a.id::VARCHAR
    LEFT JOIN sales s ON s.activity_id = a.id""")

SALES_CUBE = _q(DAY, """days AS (SELECT date_trunc('month', d)::DATE AS first, d AS last FROM p),
  skus AS (SELECT DISTINCT s.dt, s.id, s.tm_id, c2.parent_id AS category1_id FROM sku_info s
    JOIN base_lookup t ON t.kind = 'base_trademark' AND t.id = s.tm_id AND t.dt = s.dt
    JOIN base_lookup u ON u.kind = 'spu_info' AND u.id = s.spu_id AND u.dt = s.dt
    JOIN base_lookup c3 ON c3.kind = 'base_category3' AND c3.id = s.category3_id AND c3.dt = s.dt
    JOIN base_lookup c2 ON c2.kind = 'base_category2' AND c2.id = c3.parent_id AND c2.dt = s.dt
    JOIN base_lookup c1 ON c1.kind = 'base_category1' AND c1.id = c2.parent_id AND c1.dt = s.dt)""", body="""
    SELECT grouping(o.province_id) = 0 AS by_province, grouping(s.category1_id) = 0 AS by_category, grouping(s.tm_id) = 0 AS by_brand,
      o.province_id, s.category1_id, s.tm_id, count(DISTINCT l.order_id) AS order_count, count(DISTINCT l.user_id) AS buyer_count,
      sum(l.sku_num)::BIGINT AS sku_num, sum((l.order_price * l.sku_num)::DECIMAL(16,2))::DECIMAL(38,2) AS total_amount, (SELECT d FROM p) AS dt
    FROM (SELECT DISTINCT * FROM order_detail) l
    JOIN (SELECT DISTINCT dt, id, province_id FROM order_info) o ON o.id = l.order_id AND o.dt = l.dt
    JOIN skus s ON s.id = l.sku_id AND s.dt = l.dt
    WHERE l.dt BETWEEN (SELECT first FROM days) AND (SELECT last FROM days)
    GROUP BY CUBE (o.province_id, s.category1_id, s.tm_id) HAVING count(*) > 0""")

REFERENCE_SQL.update({"campaign_performance": CAMPAIGN_PERFORMANCE, "sales_cube": SALES_CUBE})
