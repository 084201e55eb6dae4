"""Shared helpers for comparing Spark results with expected rows."""

import datetime
import decimal
import os
from collections import Counter

import duckdb


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows(df_or_rows):
    items = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return [tuple(normalize(v) for v in r) for r in items]


def same_multiset(a, b):
    return Counter(a) == Counter(b)


def duckdb_over(data_dir):
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{data_dir}/{name}'")
    return con


def utc(y, mo, d, h=0, mi=0, s=0):
    return datetime.datetime(y, mo, d, h, mi, s)
