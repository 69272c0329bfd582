"""Named jobs: each reads the logs it needs from a folder and runs one query.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
parquet file per log (``behavior_log.parquet`` and so on), and returns a
lazy DataFrame with the job's output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.operators import (activity, alerts, fraud, journeys, lateness,
                               orders, patterns, sensors, text, topics,
                               traffic, windows)
from ebbflow.sources import ingest
from ebbflow.tables import load


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 viewed items per 2-hour window sliding hourly."""
    return traffic.hot_items(load(spark, data_dir, "behavior_log"))


def windowed_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop-wide page views per 2-hour window sliding hourly."""
    return traffic.windowed_page_views(load(spark, data_dir, "behavior_log"))


def windowed_category_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per category per 2-hour window sliding hourly."""
    return traffic.windowed_category_page_views(
        load(spark, data_dir, "behavior_log"))


def windowed_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per sliding window, and the never-forgetting count."""
    return traffic.windowed_unique_visitors(load(spark, data_dir, "behavior_log"))


def approx_windowed_unique_visitors(spark: SparkSession,
                                    data_dir: str) -> DataFrame:
    """Sketch-based distinct viewers per sliding window."""
    return traffic.approx_windowed_unique_visitors(
        load(spark, data_dir, "behavior_log"))


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly behaviour counts, users and buyers."""
    return traffic.hourly_traffic_summary(load(spark, data_dir, "behavior_log"))


def page_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total page views."""
    return traffic.page_view_count(load(spark, data_dir, "behavior_log"))


def page_view_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running page-view count after each view."""
    return traffic.page_view_trace(load(spark, data_dir, "behavior_log"))


def unique_visitor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-viewer count at each new viewer."""
    return traffic.unique_visitor_count(load(spark, data_dir, "behavior_log"))


def behavior_late_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per window that a 3-second watermark would drop."""
    return traffic.behavior_late_views(load(spark, data_dir, "behavior_log"))


def dedupe_redelivered_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every clickstream record."""
    return traffic.dedupe_redelivered(load(spark, data_dir, "behavior_log"))


def redistribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream spread round-robin over 8 partitions."""
    return traffic.redistribute(load(spark, data_dir, "behavior_log"), 8)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_readings")


def sensor_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level total per sensor after every reading."""
    return sensors.running_sum(_readings(spark, data_dir))


def sensor_running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean level per sensor after every reading."""
    return sensors.running_avg(_readings(spark, data_dir))


def sensor_running_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct levels per sensor so far, after every reading."""
    return sensors.running_distinct(_readings(spark, data_dir))


def sensor_running_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three highest levels per sensor so far, after every reading."""
    return sensors.running_top(_readings(spark, data_dir), 3)


def consecutive_high_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two adjacent readings of a sensor both above level 10."""
    return sensors.consecutive_high(_readings(spark, data_dir))


def sliding_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second reading, the sensor's last three readings."""
    return sensors.count_windows(_readings(spark, data_dir), 3, 2)


def tumbling_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint batches of three readings per sensor."""
    return sensors.count_windows(_readings(spark, data_dir), 3, 3)


def sensor_json_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message payload after every reading: the sensor's running record."""
    return sensors.running_records(_readings(spark, data_dir)).select(
        "seq", "value")


def sensor_history_to_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor ordered list of running records, as a store holds it."""
    return sensors.running_records(_readings(spark, data_dir)).select(
        F.col("id").alias("key"), "pos", "value")


def sensor_latest_to_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest running record per sensor, as a key-value store holds it."""
    return sensors.latest_json(_readings(spark, data_dir))


def sensor_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest running record per sensor, as a search index holds it."""
    return sensors.latest_json(_readings(spark, data_dir), "doc_id", "document")


def sensor_upsert_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest running record per sensor, as the upserted table holds it."""
    return sensors.latest_records(_readings(spark, data_dir))


def route_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings labelled main, s2 or other by first matching rule."""
    return sensors.route(_readings(spark, data_dir))


def table_filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over the readings: sensor_1's ids and levels."""
    return sensors.table_filter_project(spark, _readings(spark, data_dir))


def merge_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and switch updates as one typed stream."""
    return sensors.merge_streams(_readings(spark, data_dir),
                                 load(spark, data_dir, "config_updates"))


def config_switch_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's branch from the switch value in force at its time."""
    return sensors.apply_config(_readings(spark, data_dir),
                                load(spark, data_dir, "config_updates"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "text_lines")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return text.word_count(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's words with their positions."""
    return text.tokenize(_lines(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word occurrence, the count of that word so far."""
    return text.running_word_count(_lines(spark, data_dir))


def recoverable_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``word_n`` messages a restartable running word count delivers."""
    return text.word_count_messages(
        text.running_word_count(_lines(spark, data_dir)))


def token_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated tokens of every line, as an ordered log."""
    return text.token_log(_lines(spark, data_dir))


def tumbling_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor per 5-second window."""
    return windows.window_rows(_readings(spark, data_dir), size=5000)


def tumbling_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level total and first timestamp per sensor per 5-second window."""
    return windows.window_sum(_readings(spark, data_dir), size=5000)


def tumbling_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level per sensor per 5-second window."""
    return windows.window_avg(_readings(spark, data_dir), size=5000)


def sliding_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5-second windows starting every 2 seconds."""
    return windows.window_rows(_readings(spark, data_dir), size=5000,
                               slide=2000)


def session_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor session (more than 3 s of silence splits)."""
    return windows.session_rows(_readings(spark, data_dir), gap=3000)


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark in force at each reading and the reading's lag."""
    return lateness.watermark_trace(_readings(spark, data_dir))


def split_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged late when their 5-second window had closed."""
    return lateness.split_late_rows(_readings(spark, data_dir))


def window_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second window firings with 2 seconds of allowed lateness."""
    return lateness.window_with_lateness(_readings(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays matched with provider receipts on transaction id."""
    return orders.reconcile_payments(load(spark, data_dir, "order_log"),
                                     load(spark, data_dir, "receipt_log"))


def order_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order creation, payment, delay and receipt flags."""
    return orders.payment_audit(load(spark, data_dir, "order_log"),
                                load(spark, data_dir, "receipt_log"))


def receipt_match_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily receipts per channel, matched and unmatched."""
    return orders.receipts_by_channel(load(spark, data_dir, "receipt_log"),
                                      load(spark, data_dir, "order_log"))


def order_status_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status from 30-minute event-time sessions."""
    return orders.status_by_session(load(spark, data_dir, "order_log"))


def order_status_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status from a create-then-pay pattern within 30 minutes."""
    return orders.status_by_pattern(load(spark, data_dir, "order_log"))


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad click with its capped daily count and blacklist status."""
    return fraud.ad_click_blacklist(load(spark, data_dir, "ad_click_log"))


def ad_clicks_by_province_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks per province and ad without blocked clicks."""
    return fraud.clean_province_clicks(load(spark, data_dir, "ad_click_log"))


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two adjacent failed logins of a user within 2 seconds."""
    return fraud.login_fail_pairs(load(spark, data_dir, "login_log"))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive failed logins in event time, at most 2 seconds apart."""
    return fraud.login_fail_bursts(load(spark, data_dir, "login_log"))


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing events per channel and behaviour."""
    return activity.channel_behavior_counts(load(spark, data_dir, "marketing_log"))


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user-activity stream from four logs."""
    return activity.union_activity(load(spark, data_dir, "behavior_log"),
                                   load(spark, data_dir, "ad_click_log"),
                                   load(spark, data_dir, "login_log"),
                                   load(spark, data_dir, "marketing_log"))


def pattern_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor_1 reading with the next sensor_1 reading."""
    return patterns.match_times(_readings(spark, data_dir),
                                patterns.sensor_is("sensor_1"))


def pattern_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs of sensor_1 readings not crossing a sensor_2 reading."""
    return patterns.match_until(_readings(spark, data_dir),
                                patterns.sensor_is("sensor_1"),
                                patterns.sensor_is("sensor_2"))


def pattern_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two to four consecutive sensor_1 readings."""
    return patterns.match_repeat(_readings(spark, data_dir),
                                 patterns.sensor_is("sensor_1"), 2, 4)


def pattern_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from sensor_1 or above level 20."""
    return patterns.match_any(_readings(spark, data_dir),
                              [patterns.sensor_is("sensor_1"), F.col("vc") > 20])


def pattern_next_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """sensor_1 directly followed by sensor_2 within 2 s, with timeouts."""
    return patterns.match_next_within(_readings(spark, data_dir),
                                      patterns.sensor_is("sensor_1"),
                                      patterns.sensor_is("sensor_2"), 2000)


def delayed_threshold_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert 5 s after a high reading unless the next one falls below 10."""
    return alerts.delayed_threshold_alert(_readings(spark, data_dir))


def wall_clock_threshold_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-second high-level alert on the job's processing clock."""
    return alerts.wall_clock_threshold_alert(_readings(spark, data_dir))


def rising_level_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor's level has not fallen for 5 seconds."""
    return alerts.rising_level_alert(_readings(spark, data_dir))


def sensor_daily_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and day: readings, alerts of three kinds, late readings."""
    return alerts.daily_alert_digest(_readings(spark, data_dir))


def ingest_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and event time of every raw landing line."""
    return ingest.validate_feed(load(spark, data_dir, "raw_feed"))


def item_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day: views, carts, favourites, buys and buy rate."""
    return traffic.item_funnel_daily(load(spark, data_dir, "behavior_log"))


def login_fail_address_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive failed logins from one address within 2 seconds."""
    return fraud.address_fail_bursts(load(spark, data_dir, "login_log"))


def order_pay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily create-to-pay delay quantiles of paid orders."""
    return orders.pay_delay_quantiles(load(spark, data_dir, "order_log"),
                                      load(spark, data_dir, "receipt_log"))


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the archived topic that a committed reader sees."""
    return topics.committed_messages(load(spark, data_dir, "topic_log"))


def account_takeover_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins that succeed right after failures, with the next hour's purchases."""
    return journeys.suspect_logins(load(spark, data_dir, "login_log"),
                                   load(spark, data_dir, "behavior_log"))


def ad_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and day, clicks and the purchases they led to within seven days."""
    return journeys.ad_conversions(load(spark, data_dir, "ad_click_log"),
                                   load(spark, data_dir, "behavior_log"))


def bot_pair_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a user clicked one ad 100 times or more."""
    return fraud.bot_pair_days(load(spark, data_dir, "ad_click_log"))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items put in the cart and not bought within 24 hours, per day."""
    return journeys.cart_abandonment(load(spark, data_dir, "behavior_log"))


def daily_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, visitors, one-item and buying visits and time spent, per day."""
    return journeys.daily_visits(load(spark, data_dir, "behavior_log"))


def install_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each install day and channel still active at each age."""
    return journeys.cohort_retention(load(spark, data_dir, "marketing_log"),
                                     load(spark, data_dir, "behavior_log"))


def next_item_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three items viewed most often right after each item."""
    return journeys.next_items(load(spark, data_dir, "behavior_log"))


def sensor_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far above the level around them."""
    return alerts.spikes(load(spark, data_dir, "sensor_readings"))


def stuck_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of an hour or more in which a sensor's level never changes."""
    return alerts.stuck_sensors(load(spark, data_dir, "sensor_readings"))


def revised_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly figures that late rows changed after they were published."""
    return traffic.revised_hours(load(spark, data_dir, "behavior_log"))


def app_installed_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """App users gained, lost and standing, per day and marketing channel."""
    return journeys.installed_base(load(spark, data_dir, "marketing_log"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items that the same users buy on the same day."""
    return journeys.bought_together(load(spark, data_dir, "behavior_log"))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts connected through shared login addresses."""
    return fraud.account_rings(load(spark, data_dir, "login_log"))


def log_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the rows of each log arrive behind its newest one."""
    return lateness.delay_profile({name: (load(spark, data_dir, name), unit)
                                   for name, unit in lateness.LOG_UNITS.items()})


def wall_clock_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each sensor's readings by when they arrive."""
    return windows.wall_clock_sessions(load(spark, data_dir, "sensor_readings"))
