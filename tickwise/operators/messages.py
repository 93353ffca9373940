"""Feature rows as JSON messages, and decoding of message logs.

A message log (topic) is a table ``(offset, published_at, value)`` where
``value`` is one flat JSON object. Decoding is a ``from_json`` projection:
it keeps the offset, reads keys exactly, turns NaN into null and sends
unreadable payloads to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import columns as C
from tickwise.functions import json_codec as J
from tickwise.schemas import FEATURE_COLUMNS, FEATURE_ROW_COLUMNS, FEATURE_WIRE_NAMES, INTEGER_FEATURES


def _payload(log: DataFrame, schema) -> DataFrame:
    """Add the parsed payload as ``_j``, parsed exactly once per message.

    The parser has no generated code, so an expression that Catalyst copies
    into a filter and a projection would run it several times per row; a
    one-element generator keeps it a single evaluation that later filters
    and projections read.
    """
    return log.select(*log.columns, F.explode(F.array(J.decode("value", schema))).alias("_j"))


def _readable() -> Column:
    return F.col("_j").isNotNull() & F.col(f"_j.{J.CORRUPT}").isNull()


def _number(field: str, integer: bool = False) -> Column:
    """A payload field as a number: text that does not read as one, NaN and
    JSON null are missing; integers are whole numbers."""
    v = C.nan_to_null(F.col("_j")[field].try_cast("double"))
    return v.try_cast("int") if integer else v


def decode_quotes(log: DataFrame) -> DataFrame:
    """Typed feature rows of every readable raw-topic message.

    ``date`` accepts ``YYYY-MM-DD`` with an optional time part (else null);
    absent keys, JSON null and NaN give null; the ticker is kept exactly as
    sent. Repeated payloads stay separate rows (one per offset).
    """
    parsed = _payload(log, schemas.QUOTE_PAYLOAD).filter(_readable())
    cols = [F.col("offset"), F.col("published_at")]
    for name in FEATURE_ROW_COLUMNS:
        wire = FEATURE_WIRE_NAMES[name]
        if name == "date":
            cols.append(C.parse_wire_date(F.col("_j")[wire]).alias("date"))
        elif name == "ticker":
            cols.append(F.col("_j")[wire].alias("ticker"))
        else:
            cols.append(_number(wire, name in INTEGER_FEATURES).alias(name))
    return parsed.select(*cols)


def quote_rejects(log: DataFrame) -> DataFrame:
    """Messages that cannot be read: ``malformed`` (not one complete JSON
    object) or ``bad_date`` (a Date that is present but does not parse).
    Bad-date messages are still decoded, with a null date."""
    parsed = _payload(log, schemas.QUOTE_PAYLOAD)
    reason = (F.when(~_readable(), F.lit("malformed"))
              .when(C.is_bad_wire_date(F.col("_j")["Date"]), F.lit("bad_date")))
    return (parsed.select("offset", reason.alias("reason"), "value")
            .filter(F.col("reason").isNotNull()))


def scorable(quotes: DataFrame) -> DataFrame:
    """Decoded messages carrying all nine features (ticker, date and label
    may be missing)."""
    return quotes.filter(C.all_not_null(FEATURE_COLUMNS))


def has_ticker() -> Column:
    return F.col("ticker").isNotNull() & (F.col("ticker") != "")


def stream_profile(log: DataFrame) -> DataFrame:
    """Messages, readable messages, scorable messages and distinct non-empty
    tickers, in one scan."""
    parsed = _payload(log, schemas.QUOTE_PAYLOAD)
    readable = _readable()
    feats = F.lit(True)
    for name in FEATURE_COLUMNS:
        feats = feats & _number(FEATURE_WIRE_NAMES[name], name in INTEGER_FEATURES).isNotNull()
    ticker = F.col("_j")["ticker"]
    return parsed.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(readable).alias("decoded"),
        F.count_if(readable & feats).alias("scorable"),
        F.count_distinct(F.when(readable & ticker.isNotNull() & (ticker != ""), ticker)).alias("tickers"),
    )


def wire_columns(rows: DataFrame) -> dict[str, Column]:
    """Feature-row columns under their wire names; Date in wire form."""
    out = {}
    for name in FEATURE_ROW_COLUMNS:
        c = F.col(name)
        if name == "date":
            c = C.format_wire_date(c)
        out[FEATURE_WIRE_NAMES[name]] = c
    return out


def encode_feature_messages(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(key, value)``: the ticker and the row as one flat JSON object.

    ``keep`` names extra columns (such as a sequence number) to carry along
    in front.
    """
    return rows.select(*(keep or []), F.col("ticker").alias("key"),
                       J.encode(wire_columns(rows)).alias("value"))


def publish_order(rows: DataFrame) -> list[str]:
    """Ticker, then date, then the remaining columns."""
    return ["ticker", "date", *[c for c in rows.columns if c not in ("ticker", "date")]]


def first_rows(rows: DataFrame, n: int = 50_000) -> DataFrame:
    """The first ``n`` rows in publish order with ``seq`` from 0.

    ``rows`` are feature rows (ticker and date never null). A plain sorted
    limit would merge up to n rows from every partition in one task; here
    the cut-off is located from small counts instead: rows per ticker find
    the ticker where the n-th row falls, that ticker's rows per day find the
    day, and only the rows of that single ticker and day are ranked. The
    selection (at most n rows) is then numbered.
    """
    order = publish_order(rows)
    t = F.col("ticker")
    per_ticker = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"))
    # One row per ticker: a window over the ticker counts, not the rows.
    before = F.coalesce(F.sum("_n").over(Window.orderBy("ticker").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    cut = (per_ticker.withColumn("_before", before).filter(F.col("_before") < n)
           .agg(F.max_by(F.struct("ticker", "_before", "_n"), F.col("ticker")).alias("b")).first()["b"])
    if cut is None:
        selected = rows
    elif cut["_before"] + cut["_n"] <= n:
        selected = rows.filter(t <= F.lit(cut["ticker"]))
    else:
        ticker, taken = cut["ticker"], cut["_before"]
        one = rows.filter(t == F.lit(ticker))
        days = sorted((r["date"], r["n"]) for r in
                      one.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect())
        day, on_earlier_days = None, 0
        for d, count in days:
            if taken + on_earlier_days + count >= n:
                day = d
                break
            on_earlier_days += count
        d = F.col("date")
        last_day = (one.filter(d == F.lit(day)).orderBy(*order)
                    .limit(n - taken - on_earlier_days))
        selected = (rows.filter(t < F.lit(ticker))
                    .unionByName(one.filter(d < F.lit(day)))
                    .unionByName(last_day))
    w = Window.orderBy(*order)
    return selected.select((F.row_number().over(w) - 1).cast("long").alias("seq"), *rows.columns)


def decode_signals(log: DataFrame) -> DataFrame:
    """Typed prediction messages; missing or null values give null."""
    parsed = _payload(log, schemas.SIGNAL_PAYLOAD)
    j = F.col("_j")
    return parsed.select(
        "offset",
        j["ticker"].alias("ticker"),
        C.parse_wire_date(j["date"]).alias("date"),
        _number("adj_close").alias("adj_close"),
        _number("volume").alias("volume"),
        _number("prediction", integer=True).alias("prediction"),
        j["signal"].alias("signal"),
        _number("probability").alias("probability"),
    )


def reconcile(quotes: DataFrame, signal_log: DataFrame) -> DataFrame:
    """Tickers and dates for which the number of scorable messages differs from that of predictions.

    ``quotes`` are decoded messages, ``signal_log`` is the log of predictions, of which every readable one
    counts. Null tickers and dates are values like others. Both sides are counted in one aggregation, so a
    busy ticker shuffles no more than one row per date and task.
    """
    preds = _payload(signal_log, schemas.SIGNAL_PAYLOAD).filter(_readable())
    one, none = F.lit(1), F.lit(0)
    both = scorable(quotes).select("ticker", "date", one.alias("m"), none.alias("p")).unionByName(preds.select(
        F.col("_j")["ticker"].alias("ticker"), C.parse_wire_date(F.col("_j")["date"]).alias("date"), none.alias("m"), one.alias("p")))
    return (both.groupBy("ticker", "date").agg(F.sum("m").alias("messages"), F.sum("p").alias("predictions"))
            .filter(F.col("messages") != F.col("predictions")))


def oldest(log: DataFrame, n: int | None = 5000, accuracy: int = 10_000) -> DataFrame:
    """The first ``n`` messages by offset (all when ``n`` is None).

    Offsets are unique, so a quantile sketch of the offsets gives a bound
    whose rank is at least n (the sketch's rank error is at most
    total / accuracy, and the bound is taken that much further out).
    Filtering on it, which also skips Parquet row groups by their offset
    statistics, leaves a small set to rank instead of merging n rows from
    every partition in one task.
    """
    if n is None:
        return log
    total = log.count()
    if total <= n:
        return log
    p = min(1.0, n / total + 2.0 / accuracy)
    bound = log.agg(F.percentile_approx("offset", p, accuracy)).first()[0]
    head = log.filter(F.col("offset") <= F.lit(bound))
    if head.count() < n:
        # Never expected from the sketch's guarantee; stay exact regardless.
        head = log
    return head.orderBy("offset").limit(n)
