"""Declared record types and column lists.

Internally every column is snake_case; the original spellings (``Adj Close``,
``MA5_ratio`` ...) appear only at the CSV and JSON boundaries, through the
name maps below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Price columns of a daily bar, in file order.
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]

# A typed bar: the ticker comes from the file name, everything else from a CSV row.
BAR_COLUMNS = ["ticker", "date", *PRICE_COLUMNS, "volume"]

# Columns checked by the audits that run on prices and volume.
VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]

# Order of two bars of one ticker: by date, then by value, so that two
# different bars of the same day are ordered deterministically.
BAR_ORDER = ["date", *PRICE_COLUMNS, "volume"]

# The nine model features, in training order.
FEATURE_COLUMNS = [
    "adj_close",
    "volume",
    "volatility",
    "ma5_ratio",
    "ma20_ratio",
    "ma_cross",
    "price_change",
    "day_of_week",
    "month",
]

# The seven price-derived features that min-max scaling maps into [0, 1].
SCALED_COLUMNS = FEATURE_COLUMNS[:7]

LABEL_COLUMN = "target"

# Feature-row column order (as written to CSV and sent as messages).
FEATURE_ROW_COLUMNS = [
    "date",
    "adj_close",
    "volume",
    "ticker",
    "target",
    "volatility",
    "ma5_ratio",
    "ma20_ratio",
    "ma_cross",
    "price_change",
    "day_of_week",
    "month",
]

# Wire and CSV names of the feature-row columns, in the same order.
FEATURE_WIRE_NAMES = {
    "date": "Date",
    "adj_close": "Adj Close",
    "volume": "Volume",
    "ticker": "ticker",
    "target": "target",
    "volatility": "volatility",
    "ma5_ratio": "MA5_ratio",
    "ma20_ratio": "MA20_ratio",
    "ma_cross": "MA_cross",
    "price_change": "price_change",
    "day_of_week": "day_of_week",
    "month": "month",
}

# CSV header names of a daily-bar file, in file order.
BAR_CSV_NAMES = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

INTEGER_FEATURES = {"target", "day_of_week", "month"}

# Rows of daily-bar files as they land: the source file and the CSV fields.
RAW_BAR = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("date", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS],
    ]
)

# CSV schema of one bar file; its header has the names of BAR_CSV_NAMES.
BAR_CSV = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS]
)

BAR = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS],
    ]
)

FILE_LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def feature_row_schema(volume_type: T.DataType = T.DoubleType()) -> T.StructType:
    """Schema of a feature row; volume is whole before scaling, double after."""
    fields = []
    for name in FEATURE_ROW_COLUMNS:
        if name == "date":
            dtype: T.DataType = T.DateType()
        elif name == "ticker":
            dtype = T.StringType()
        elif name in INTEGER_FEATURES:
            dtype = T.IntegerType()
        elif name == "volume":
            dtype = volume_type
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


SCALED_FEATURE_ROW = feature_row_schema(T.DoubleType())

# CSV schema of the scaled feature table (the Date column keeps a time part
# when written by other tools, so it is read as text and parsed).
FEATURE_CSV = T.StructType(
    [
        T.StructField(FEATURE_WIRE_NAMES[f.name], T.StringType() if f.name == "date" else f.dataType)
        for f in SCALED_FEATURE_ROW.fields
    ]
)

# JSON payloads are read field by field as text and converted afterwards,
# so a value of an unexpected JSON type (a number sent as a string, NaN in
# an integer field) makes that value missing rather than the whole message
# unreadable. Raw-topic (quote) payload, by wire key:
QUOTE_PAYLOAD = T.StructType(
    [T.StructField(FEATURE_WIRE_NAMES[name], T.StringType()) for name in FEATURE_ROW_COLUMNS]
)

# Predictions-topic (signal) payload.
SIGNAL_PAYLOAD = T.StructType(
    [T.StructField(name, T.StringType())
     for name in ("ticker", "date", "adj_close", "volume", "prediction", "signal", "probability")]
)

# A message log (topic) landed as a table.
TOPIC = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Decoded raw-topic message.
QUOTE = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        *[
            T.StructField(f.name, f.dataType)
            for f in SCALED_FEATURE_ROW.fields
        ],
    ]
)

RUNNING_STATS = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("avg_volume", T.DoubleType()),
        T.StructField("trend", T.DoubleType()),
        T.StructField("trend_label", T.StringType()),
        T.StructField("data_points", T.LongType()),
    ]
)

PREDICTION = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("signal", T.StringType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

# A ticker's current signal.
TREND_ALERT = T.StructType([RUNNING_STATS[name] for name in ("offset", "ticker", "date", "trend", "trend_label")])

CURRENT_SIGNAL = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("signal", T.StringType()),
        T.StructField("probability", T.DoubleType()),
    ]
)
