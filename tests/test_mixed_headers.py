"""Bar files with headers of their own, written by the test."""

from __future__ import annotations

import datetime as dt

from tickwise.session import fresh_dir
from tickwise.sources import bars, files


def test_values_go_to_the_columns_of_their_own_header(spark):
    texts = {"A#1+%x": "Date,Open,High,Low,Close,Adj Close,Volume\n2020-01-02,1,2,3,4,5,6\n2020-01-02,1,2,3,4,5,6\n",
             "B": "Volume,Adj Close,Close,Low,High,Open,Date\n6,NaN,4,3,2,,2020-01-02\n",
             "C": "Date,Open,High,Low,Close,Volume\nn/a,1,2,3,4,6\n2020-01-03,1,2,3,4,6\n",
             "D": "Note,Date,Close\nx,2020-01-04,7\n", "E": "Date,Open,High,Low,Close,Adj Close,Volume\n", "F": ""}
    folder = fresh_dir(spark, "test-headers").removeprefix("file:")
    path = spark._jvm.org.apache.hadoop.fs.Path
    disk = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for ticker, text in texts.items():
        out = disk.create(path(folder, f"{ticker}.csv"))
        out.write(bytearray(text.encode()))
        out.close()
    found = bars.land_bars(files.read_mixed_bar_csv(spark, folder), folder).collect()
    day = lambda n: dt.date(2020, 1, n)
    assert sorted(map(tuple, found), key=str) == sorted([
        ("A#1+%x", day(2), 1, 2, 3, 4, 5, 6), ("A#1+%x", day(2), 1, 2, 3, 4, 5, 6), ("B", day(2), None, 2, 3, 4, None, 6),
        ("C", None, 1, 2, 3, 4, None, 6), ("C", day(3), 1, 2, 3, 4, None, 6), ("D", day(4), None, None, None, 7, None, None)], key=str)


def test_a_folder_without_files(spark):
    folder = fresh_dir(spark, "test-headers")
    path = spark._jvm.org.apache.hadoop.fs.Path
    path(folder).getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path(folder))
    assert files.read_mixed_bar_csv(spark, folder).count() == 0
