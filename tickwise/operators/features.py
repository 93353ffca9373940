"""Next-day labels and trend features per ticker.

All windows run over a ticker's clean bars in the order of ``BAR_ORDER``
(date, then values), so "next" and "20 rows" count surviving rows, not
calendar days.

Window strategy. A window partitioned by ticker puts each ticker into one
task. That is the right plan while the largest ticker fits a task, which
``per_ticker_windows`` checks with one small aggregate. When one ticker is
too large, rows are numbered within their ticker without a per-ticker task
(``sequence_within``) and cut into fixed-size buckets; each bucket also
receives the 19 rows before it and the row after it, so every window value
is computed inside one bucket and no task holds more than a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import columns as C
from tickwise.operators.ordering import sequence_within
from tickwise.schemas import BAR_ORDER, FEATURE_ROW_COLUMNS

# Look-back and look-ahead of the windows below, in rows.
LONG_WINDOW = 20
SHORT_WINDOW = 5
LOOK_BACK = LONG_WINDOW - 1
LOOK_AHEAD = 1

DEFAULT_MAX_ROWS_PER_TASK = 4_000_000


def largest_group(df: DataFrame, key: str = "ticker", weight: str | None = None) -> int:
    """Rows of the largest ``key`` group (a partial aggregate; one number
    returned). With ``weight``, each row counts that many times."""
    size = F.sum(weight) if weight else F.count(F.lit(1))
    row = df.groupBy(key).agg(size.alias("_n")).agg(F.max("_n")).first()
    return int(row[0] or 0)


def _window_columns(w: Window, price: str = "adj_close") -> dict:
    p = F.col(price)
    short = w.rowsBetween(-(SHORT_WINDOW - 1), 0)
    long = w.rowsBetween(-(LONG_WINDOW - 1), 0)
    return {
        "_next_price": F.lead(p, 1).over(w),
        "_prev_price": F.lag(p, 1).over(w),
        "_ma5": F.when(F.count(p).over(short) == SHORT_WINDOW, F.avg(p).over(short)),
        "_ma20": F.when(F.count(p).over(long) == LONG_WINDOW, F.avg(p).over(long)),
    }


def per_ticker_windows(bars: DataFrame, max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
                       price: str = "adj_close", largest: int | None = None) -> DataFrame:
    """Add ``_next_price``, ``_prev_price``, ``_ma5`` and ``_ma20`` per ticker.

    ``max_rows_per_task`` bounds the rows one window task may hold; tickers
    larger than that are processed in buckets of that many rows. ``largest``
    is an upper bound on the rows of any ticker when already known (for
    example counted on the raw input, which only needs the ticker column);
    otherwise it is measured on ``bars``.
    """
    if largest is None:
        largest = largest_group(bars)
    if largest <= max_rows_per_task:
        w = Window.partitionBy("ticker").orderBy(*BAR_ORDER)
        return bars.withColumns(_window_columns(w, price))

    bucket_rows = max(max_rows_per_task, LOOK_BACK + LOOK_AHEAD + 1)
    numbered = sequence_within(bars, ["ticker"], BAR_ORDER, name="_seq")
    seq = F.col("_seq")
    home = F.floor(seq / bucket_rows).cast("long")
    pos = seq - home * bucket_rows
    # Every row lives in its own bucket; the last LOOK_BACK rows of a bucket
    # are also context for the next one, and its first row is look-ahead for
    # the previous one.
    targets = F.array(home)
    targets = F.when(pos >= bucket_rows - LOOK_BACK, F.array_append(targets, home + 1)).otherwise(targets)
    targets = F.when((pos == 0) & (home > 0), F.array_append(targets, home - 1)).otherwise(targets)
    spread = (numbered.withColumn("_home", home)
              .withColumn("_bucket", F.explode(targets)))
    w = Window.partitionBy("ticker", "_bucket").orderBy("_seq")
    out = spread.withColumns(_window_columns(w, price))
    return out.filter(F.col("_bucket") == F.col("_home")).drop("_seq", "_home", "_bucket")


def label_next_day(clean: DataFrame, max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
                   largest: int | None = None, drop_unlabelled: bool = False) -> DataFrame:
    """``target`` = 1 when the ticker's next clean adjusted close is strictly
    higher, else 0. Ties get 0, and so does each ticker's last row, which has
    no next day; ``drop_unlabelled=True`` removes those last rows instead."""
    win = per_ticker_windows(clean, max_rows_per_task, largest=largest)
    if drop_unlabelled:
        win = win.filter(F.col("_next_price").isNotNull())
    return win.select(*clean.columns, _target().alias("target"))


def _target():
    return F.coalesce((F.col("_next_price") > F.col("adj_close")).cast("int"), F.lit(0))


def features_from_windows(win: DataFrame, keep: list[Column] | None = None) -> DataFrame:
    """Feature rows from bars with window columns; warm-up rows are dropped. ``keep`` adds columns that are never null."""
    ma5, ma20 = F.col("_ma5"), F.col("_ma20")
    cols = {
        "date": F.col("date"),
        "adj_close": F.col("adj_close"),
        "volume": F.col("volume"),
        "ticker": F.col("ticker"),
        "target": _target(),
        "volatility": C.volatility("high", "low"),
        "ma5_ratio": C.ratio("adj_close", ma5),
        "ma20_ratio": C.ratio("adj_close", ma20),
        "ma_cross": ma5 - ma20,
        "price_change": C.ratio("adj_close", "_prev_price") - F.lit(1.0),
        "day_of_week": F.weekday("date").cast("int"),
        "month": F.month("date").cast("int"),
    }
    out = win.select(*[cols[c].alias(c) for c in FEATURE_ROW_COLUMNS], *(keep or []))
    return out.dropna(how="any")


def build_features(clean: DataFrame, max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
                   largest: int | None = None) -> DataFrame:
    """Unscaled trend features per ticker and day, with the next-day label.

    ``volatility`` = (high - low) / low; ``ma5_ratio`` and ``ma20_ratio`` =
    adj_close over its 5- and 20-row trailing means; ``ma_cross`` = ma5 -
    ma20; ``price_change`` = one-row return; Monday is weekday 0. Each
    ticker's first 19 rows lack a 20-row mean and are dropped.
    """
    return features_from_windows(per_ticker_windows(clean, max_rows_per_task, largest=largest))


def latest_features(clean: DataFrame, max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
                    largest: int | None = None) -> DataFrame:
    """The last row of ``build_features`` for every ticker, in the order of its bars."""
    place = F.struct(*BAR_ORDER).alias("_place")
    rows = features_from_windows(per_ticker_windows(clean, max_rows_per_task, largest=largest), keep=[place])
    return rows.groupBy("ticker").agg(F.max(F.struct("_place", *FEATURE_ROW_COLUMNS)).alias("_last")) \
        .select(*[F.col("_last")[c].alias(c) for c in FEATURE_ROW_COLUMNS])
