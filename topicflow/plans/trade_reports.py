"""Trade prints: ingestion with corrections, bars, VWAPs, lateness, rankings and
symbol checks.

``ingested_trades`` is the trade table every report reads: valid prints
(price present, volume above 0), one per ``trade_id``, where the print received
last wins (ties: higher price, smallest venue with nulls last, latest trade
time, smallest symbol).  The winner is one ``min()`` over a struct whose
fields are the tie-break order, so it is a map-side combinable aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.codecs import decode_trade
from topicflow.functions.timecols import diff_ms, floor_to, utc_date
from topicflow.operators.aggregates import vwap
from topicflow.operators.records import distinct_records
from topicflow.operators.scans import numbered, ordered_scan
from topicflow.plans.payload_jobs import trade_topics
from topicflow.plans.sqlparts import trade_payload_ctes
from topicflow.session import list_paths, materialize, new_work_dir
from topicflow.sources.tables import read_table
from topicflow.sources.topics import read_topic
from topicflow.streaming.runner import BatchSink

TRADE_COLUMNS = ["trade_id", "symbol", "price", "volume", "venue", "traded_at", "received_at"]


def is_valid_print(df: DataFrame):
    return F.col("price").isNotNull() & (F.col("volume") > 0)


def _preference():
    """Struct that sorts the preferred print of a trade first (use with min)."""
    return F.struct((-F.unix_micros("received_at")).alias("r"), (-F.col("price")).alias("p"),
                    F.col("venue").isNull().alias("vn"), F.col("venue").alias("v"),
                    (-F.unix_micros("traded_at")).alias("t"), F.col("symbol").alias("s"),
                    *[F.col(c).alias(f"c_{c}") for c in TRADE_COLUMNS])


def pick_winners(prints: DataFrame) -> DataFrame:
    """One row per trade_id: the preferred valid print."""
    return (prints.groupBy("trade_id").agg(F.min(_preference()).alias("__w"))
            .select(*[F.col(f"__w.c_{c}").alias(c) for c in TRADE_COLUMNS]))


def _content_id(prints: DataFrame) -> int:
    """A number that is the same whenever the same rows are given, in whatever order."""
    total = prints.agg(F.sum(F.xxhash64(*prints.columns).cast("decimal(38,0)"))).first()[0]
    return int(total or 0) % (1 << 62)


def merge_trades(spark: SparkSession, table_path: str, increment: DataFrame,
                 quarantine_path: str | None = None) -> DataFrame:
    """Merge an increment of prints into the trade table at ``table_path``.

    Valid prints are unioned with the current table and the winner per trade
    is kept; invalid ones go to the increment's own folder below ``quarantine_path``
    with a reason and never replace a valid print.  Each merge writes a new numbered version folder and
    reads it back (cutting lineage); the rule is idempotent, so repeating an
    increment after a restart changes nothing.
    """
    if quarantine_path:
        reason = F.when(F.col("price").isNull(), F.lit("null_price")).otherwise(F.lit("non_positive_volume"))
        BatchSink(spark, quarantine_path)(increment.where(~is_valid_print(increment)).withColumn("reason", reason), _content_id(increment))
    done = list_paths(spark, f"{table_path}/v*/_SUCCESS")
    version = 1 + max((int(p.rsplit("/", 2)[1][1:]) for p in done), default=-1)
    valid = increment.where(is_valid_print(increment)).select(*TRADE_COLUMNS)
    if version > 0:
        valid = valid.unionByName(spark.read.parquet(f"{table_path}/v{version - 1:06d}"))
    target = f"{table_path}/v{version:06d}"
    pick_winners(valid).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ingested_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade table as ingestion keeps it (see module doc), computed in one pass."""
    prints = read_table(spark, tables_dir, "trade_prints")
    return pick_winners(prints.where(is_valid_print(prints)))


def ingest_trade_prints(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Validate trade prints and merge them into a trade table keyed by trade_id."""
    if table_path is None:
        work = new_work_dir(spark, "trades")
        table_path, quarantine_path = f"{work}/table", quarantine_path or f"{work}/quarantine"
    return merge_trades(spark, table_path, read_table(spark, tables_dir, "trade_prints"), quarantine_path)


_TRADES_CTE = """trades AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_id ORDER BY received_at DESC, price DESC, venue ASC NULLS LAST,
                                 traded_at DESC, symbol ASC) AS rn
    FROM (SELECT DISTINCT * FROM trade_prints WHERE price IS NOT NULL AND volume > 0)) WHERE rn = 1)"""

INGEST_TRADE_PRINTS_SQL = f"""
WITH {_TRADES_CTE}
SELECT trade_id, symbol, price, volume, venue, traded_at, received_at FROM trades
"""


def ohlc_bars_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute open/high/low/close/volume bars per symbol (UTC minutes of trade time)."""
    t = ingested_trades(spark, tables_dir)
    ordered = F.struct("traded_at", "trade_id", "price")
    return (t.groupBy("symbol", floor_to("traded_at", "minute").alias("minute_start"))
            .agg(F.min(ordered)["price"].alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(ordered)["price"].alias("close"), F.sum("volume").cast("bigint").alias("volume"),
                 F.count(F.lit(1)).alias("trades"), F.sum(F.col("price") * F.col("volume")).alias("__amt"))
            .withColumn("vwap", vwap(F.col("__amt"), F.col("volume"))).drop("__amt"))


OHLC_BARS_PER_MINUTE_SQL = f"""
WITH {_TRADES_CTE}
SELECT symbol, to_timestamp((epoch_ms(traded_at) // 60000) * 60) AS minute_start,
       ARG_MIN(price, (traded_at, trade_id)) AS open, MAX(price) AS high, MIN(price) AS low,
       ARG_MAX(price, (traded_at, trade_id)) AS close, SUM(volume)::BIGINT AS volume, COUNT(*)::BIGINT AS trades,
       SUM(price * volume) / SUM(volume) AS vwap
FROM trades GROUP BY ALL
"""


def sliding_vwap(spark: SparkSession, tables_dir: str, length_minutes: int = 5, slide_minutes: int = 1) -> DataFrame:
    """Per symbol, VWAP over windows of ``length_minutes`` starting every ``slide_minutes``."""
    t = ingested_trades(spark, tables_dir)
    win = F.window("traded_at", f"{length_minutes} minutes", f"{slide_minutes} minutes")
    return (t.groupBy("symbol", win.alias("w"))
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("volume").cast("bigint").alias("volume"),
                 F.sum(F.col("price") * F.col("volume")).alias("__amt"))
            .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "trades", "volume", vwap(F.col("__amt"), F.col("volume")).alias("vwap")))


SLIDING_VWAP_SQL = f"""
WITH {_TRADES_CTE},
x AS (SELECT t.*, to_timestamp(((epoch_ms(traded_at) // 60000) - s.k) * 60) AS window_start
      FROM trades t CROSS JOIN (SELECT UNNEST(range(5)) AS k) s)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, COUNT(*)::BIGINT AS trades,
       SUM(volume)::BIGINT AS volume, SUM(price * volume) / SUM(volume) AS vwap
FROM x GROUP BY ALL
"""


def vwap_by_venue_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of trade time, symbol and venue (null venue its own group):
    trades, volume, amount and VWAP."""
    t = ingested_trades(spark, tables_dir)
    return (t.groupBy(utc_date("traded_at").alias("day"), "symbol", "venue")
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("volume").cast("bigint").alias("volume"),
                 F.sum(F.col("price") * F.col("volume")).alias("amount"))
            .withColumn("vwap", vwap(F.col("amount"), F.col("volume"))))


VWAP_BY_VENUE_DAY_SQL = f"""
WITH {_TRADES_CTE}
SELECT CAST(timezone('UTC', traded_at) AS DATE) AS day, symbol, venue, COUNT(*)::BIGINT AS trades, SUM(volume)::BIGINT AS volume,
       SUM(price * volume) AS amount, SUM(price * volume) / SUM(volume) AS vwap
FROM trades GROUP BY ALL
"""


def late_trade_report(spark: SparkSession, tables_dir: str, late_seconds: int = 60) -> DataFrame:
    """Per symbol: trades, trades received more than ``late_seconds`` after trading,
    and the longest delay in ms."""
    t = ingested_trades(spark, tables_dir).withColumn("__d", diff_ms("received_at", "traded_at"))
    return (t.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count(F.when(F.col("__d") > late_seconds * 1000, 1)).alias("late"),
                 F.max("__d").alias("max_delay_ms")))


LATE_TRADE_REPORT_SQL = f"""
WITH {_TRADES_CTE}
SELECT symbol, COUNT(*)::BIGINT AS trades,
       COUNT(*) FILTER (WHERE epoch_ms(received_at) - epoch_ms(traded_at) > 60000)::BIGINT AS late,
       MAX(epoch_ms(received_at) - epoch_ms(traded_at))::BIGINT AS max_delay_ms
FROM trades GROUP BY symbol
"""


def top_symbols_by_volume(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per UTC trading day, the ``k`` symbols with most volume and their share."""
    t = ingested_trades(spark, tables_dir)
    per = (t.groupBy(utc_date("traded_at").alias("day"), "symbol")
           .agg(F.sum("volume").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("trades")))
    day_total = Window.partitionBy("day")
    rank = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("symbol").asc())
    # Rows here are (day, symbol) aggregates: at most days x symbols.
    return (per.withColumn("share", F.col("volume") / F.sum("volume").over(day_total))
            .withColumn("rank", F.row_number().over(rank).cast("int")).where(F.col("rank") <= k)
            .select("day", "rank", "symbol", "volume", "trades", "share"))


TOP_SYMBOLS_BY_VOLUME_SQL = f"""
WITH {_TRADES_CTE},
p AS (SELECT CAST(timezone('UTC', traded_at) AS DATE) AS day, symbol, SUM(volume) AS volume, COUNT(*) AS trades FROM trades GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY volume DESC, symbol ASC) AS rn,
             volume / SUM(volume) OVER (PARTITION BY day) AS share FROM p)
SELECT day, rn::INT AS rank, symbol, volume::BIGINT AS volume, trades::BIGINT AS trades, share FROM r WHERE rn <= 5
"""


def trade_correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with two or more distinct valid prints: first and final price."""
    prints = read_table(spark, tables_dir, "trade_prints")
    v = prints.where(is_valid_print(prints)).distinct()
    first = F.struct(F.unix_micros("received_at").alias("r"), (-F.col("price")).alias("p"),
                     F.col("venue").isNull().alias("vn"), F.col("venue").alias("v"),
                     (-F.unix_micros("traded_at")).alias("t"), F.col("symbol").alias("s"),
                     F.col("price").alias("price"))
    return (v.groupBy("trade_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.min(first).alias("__f"), F.min(_preference()).alias("__w"))
            .where(F.col("versions") >= 2)
            .select("trade_id", F.col("__f.s").alias("symbol"), F.col("__f.price").alias("first_price"),
                    F.col("__w.c_price").alias("final_price"), "versions"))


TRADE_CORRECTION_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM trade_prints WHERE price IS NOT NULL AND volume > 0),
{_TRADES_CTE},
f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY trade_id ORDER BY received_at ASC, price DESC,
                     venue ASC NULLS LAST, traded_at DESC, symbol ASC) AS rn FROM v) WHERE rn = 1),
n AS (SELECT trade_id, COUNT(*) AS versions FROM v GROUP BY trade_id HAVING COUNT(*) >= 2)
SELECT n.trade_id, f.symbol, f.price AS first_price, trades.price AS final_price, n.versions::BIGINT AS versions
FROM n JOIN f ON f.trade_id = n.trade_id JOIN trades ON trades.trade_id = n.trade_id
"""


def classify_symbols(prints: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add ``status``: listed, delisted, unnormalized (matches only after trimming
    and upper-casing) or unknown.  ``symbols`` is the instrument list, a
    dimension table joined by broadcast."""
    listed = F.broadcast(symbols.select(F.col("symbol").alias("__ls"), "delisted_at"))
    norm = F.broadcast(symbols.select(F.col("symbol").alias("__ns")).distinct())
    x = (prints.join(listed, F.col("symbol") == F.col("__ls"), "left")
         .join(norm, F.upper(F.regexp_replace("symbol", r"^\s+|\s+$", "")) == F.col("__ns"), "left"))
    status = (F.when(F.col("__ls").isNotNull() & (F.col("delisted_at").isNull() |
                                                  (F.col("traded_at") < F.col("delisted_at"))), F.lit("listed"))
              .when(F.col("__ls").isNotNull(), F.lit("delisted"))
              .when(F.col("__ns").isNotNull(), F.lit("unnormalized"))
              .otherwise(F.lit("unknown")))
    return x.withColumn("status", status).drop("__ls", "delisted_at", "__ns")


def trade_symbol_validation(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per symbol as written and status: rows and volume.  Trades whose status is
    not ``listed`` are written to ``quarantine_path``, or else to a new work folder."""
    quarantine_path = quarantine_path or new_work_dir(spark, "trade-symbol-validation")
    prints = read_table(spark, tables_dir, "trade_prints").distinct()
    c = classify_symbols(prints, read_table(spark, tables_dir, "symbols"))
    c.where(F.col("status") != "listed").write.parquet(quarantine_path)
    return (c.groupBy("symbol", "status")
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume")))


TRADE_SYMBOL_VALIDATION_SQL = """
WITH p AS (SELECT DISTINCT * FROM trade_prints),
c AS (SELECT p.*, CASE
        WHEN s.symbol IS NOT NULL AND (s.delisted_at IS NULL OR p.traded_at < s.delisted_at) THEN 'listed'
        WHEN s.symbol IS NOT NULL THEN 'delisted'
        WHEN EXISTS (SELECT 1 FROM symbols n WHERE n.symbol = upper(regexp_replace(p.symbol, '^\\s+|\\s+$', '', 'g'))) THEN 'unnormalized'
        ELSE 'unknown' END AS status
      FROM p LEFT JOIN symbols s ON s.symbol = p.symbol)
SELECT symbol, status, COUNT(*)::BIGINT AS rows, COALESCE(SUM(volume), 0)::BIGINT AS volume FROM c GROUP BY ALL
"""


def trade_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ingested trade beside the last price that the trade feed had shown for its symbol, and the deviation from it.

    The feed price is that of the latest feed record up to the trade's time, however old; of several at one time the highest counts.
    Trades and feed records are put in one order per symbol and scanned in hours, so a busy symbol is spread over tasks.
    """
    feed = (read_topic(spark, tables_dir, trade_topics(spark, tables_dir)).where("timestampType != -1")
            .select("timestamp", decode_trade("value").alias("t")).where("t is not null")
            .groupBy("t.symbol", F.col("timestamp").alias("at")).agg(F.max("t.price").alias("feed_price")))
    trades = ingested_trades(spark, tables_dir).select(
        "symbol", F.col("traded_at").alias("at"), "trade_id", "price").withColumn("is_trade", F.lit(True))
    both = feed.unionByName(trades, allowMissingColumns=True).withColumn("us", F.unix_micros("at"))
    shown = F.when(F.col("is_trade").isNull(), F.struct(F.col("at").alias("feed_time"), "feed_price"))
    scanned = ordered_scan(materialize(both), ["symbol"], "us", F.floor(F.col("us") / 3_600_000_000), shown, "max", "shown",
                           include_current=True)
    return scanned.where("is_trade").select(
        "trade_id", "symbol", F.col("at").alias("traded_at"), "price", "shown.feed_price", "shown.feed_time",
        F.when(F.col("shown.feed_price") != 0, F.col("price") / F.col("shown.feed_price") - 1).alias("deviation"))


TRADE_PRICE_CHECK_SQL = f"""
WITH {_TRADES_CTE}, {trade_payload_ctes("feed")},
f AS (SELECT symbol, "timestamp" AS feed_time, MAX(price) AS feed_price FROM feed WHERE "timestampType" <> -1 GROUP BY ALL)
SELECT t.trade_id, t.symbol, t.traded_at, t.price, f.feed_price, f.feed_time,
       CASE WHEN f.feed_price <> 0 THEN t.price / f.feed_price - 1 END AS deviation
FROM trades t ASOF LEFT JOIN f ON t.symbol = f.symbol AND t.traded_at >= f.feed_time
"""


def consolidated_trade_tape(spark: SparkSession, tables_dir: str, tape_path: str | None = None) -> DataFrame:
    """All trades of the trade topics on one tape in time order, numbered from 1, each with its symbol's price before it.

    The tape is written to ``tape_path``, or else to a new work folder, in files that follow each other by ``seq``.  Trades at one instant are
    ordered by topic, partition and offset.  Records without a time are left out.
    """
    tape_path = tape_path or f"{new_work_dir(spark, 'trade-tape')}/tape"
    log = read_topic(spark, tables_dir, trade_topics(spark, tables_dir)).where("timestampType != -1")
    decoded = log.select("topic", "partition", "offset", "timestamp", decode_trade("value").alias("trade")).where("trade is not null")
    trades = materialize(distinct_records(decoded)).select("topic", "partition", "offset", "timestamp", "trade.*")
    tape = numbered(trades, [], F.date_trunc("minute", "timestamp"), ["timestamp", "topic", "partition", "offset"], "number")
    tape = materialize(tape.withColumn("seq", F.col("number") + 1).drop("number"))
    priced = ordered_scan(tape, ["symbol"], "seq", F.floor(F.col("seq") / (1 << 20)), F.struct("seq", "price"), "max", "previous")
    (priced.select("seq", "topic", "partition", "offset", "timestamp", "symbol", "price", "volume", F.col("previous.price").alias("previous_price"))
     .repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(tape_path))
    return spark.read.parquet(tape_path)


CONSOLIDATED_TRADE_TAPE_SQL = f"""
WITH {trade_payload_ctes()}
SELECT ROW_NUMBER() OVER tape AS seq, topic, "partition", "offset", "timestamp", symbol, price, volume,
       LAG(price) OVER (PARTITION BY symbol ORDER BY "timestamp", topic, "partition", "offset") AS previous_price
FROM trades WHERE "timestampType" <> -1 WINDOW tape AS (ORDER BY "timestamp", topic, "partition", "offset")
"""


def vwap_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades, volume and volume-weighted price of each symbol and UTC hour, as known when the hour ended and as they are now.

    Both follow the rules of ingestion: valid prints, one per trade, the last one received.  The first figures
    use only what had been received before the end of the hour.
    """
    prints = read_table(spark, tables_dir, "trade_prints")
    valid = prints.where(is_valid_print(prints)).distinct()
    hour, hour_end = floor_to("traded_at", "hour"), F.col("hour_start") + F.expr("interval 1 hour")
    # A trade can count in the hours that its prints name.
    hours = valid.select("trade_id", hour.alias("hour_start")).distinct()
    known = valid.join(hours, "trade_id").where(F.col("received_at") < hour_end)
    first = (known.groupBy("trade_id", "hour_start").agg(F.min(_preference()).alias("__w"))
             .select("hour_start", *[F.col(f"__w.c_{c}").alias(c) for c in TRADE_COLUMNS]).where(hour == F.col("hour_start")))
    final = pick_winners(valid).withColumn("hour_start", hour)
    both = first.withColumn("is_first", F.lit(True)).unionByName(final.withColumn("is_first", F.lit(False)))
    figures = []
    for prefix, chosen in (("first_", F.col("is_first")), ("", ~F.col("is_first"))):
        figures += [F.count(F.when(chosen, 1)).alias(f"{prefix}trades"), F.coalesce(F.sum(F.when(chosen, F.col("volume"))), F.lit(0)).alias(f"{prefix}volume"),
                    F.sum(F.when(chosen, F.col("price") * F.col("volume"))).alias(f"{prefix}amount")]
    return both.groupBy("symbol", "hour_start").agg(*figures).select(
        "symbol", "hour_start", "first_trades", "first_volume", vwap(F.col("first_amount"), F.col("first_volume")).alias("first_vwap"),
        "trades", "volume", vwap(F.col("amount"), F.col("volume")).alias("vwap"))


VWAP_RESTATEMENTS_SQL = f"""
WITH {_TRADES_CTE},
v AS (SELECT DISTINCT *, date_trunc('hour', timezone('UTC', traded_at)) AS h FROM trade_prints WHERE price IS NOT NULL AND volume > 0),
k AS (SELECT v.*, c.h AS hour, ROW_NUMBER() OVER (PARTITION BY v.trade_id, c.h ORDER BY received_at DESC, price DESC, venue ASC NULLS LAST,
                                                 traded_at DESC, symbol ASC) AS rn
      FROM v JOIN (SELECT DISTINCT trade_id, h FROM v) c ON c.trade_id = v.trade_id AND timezone('UTC', v.received_at) < c.h + INTERVAL 1 HOUR),
f AS (SELECT symbol, hour, COUNT(*) AS n, SUM(volume) AS q, SUM(price * volume) AS a FROM k WHERE rn = 1 AND h = hour GROUP BY ALL),
g AS (SELECT symbol, date_trunc('hour', timezone('UTC', traded_at)) AS hour, COUNT(*) AS n, SUM(volume) AS q, SUM(price * volume) AS a FROM trades GROUP BY ALL)
SELECT COALESCE(f.symbol, g.symbol) AS symbol, timezone('UTC', COALESCE(f.hour, g.hour)) AS hour_start,
       COALESCE(f.n, 0)::BIGINT AS first_trades, COALESCE(f.q, 0)::BIGINT AS first_volume, f.a / f.q AS first_vwap,
       COALESCE(g.n, 0)::BIGINT AS trades, COALESCE(g.q, 0)::BIGINT AS volume, g.a / g.q AS vwap
FROM f FULL JOIN g ON g.symbol = f.symbol AND g.hour = f.hour
"""
