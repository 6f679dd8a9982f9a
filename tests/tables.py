"""Small input tables built by the tests, written as Parquet with the extract schemas."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq

POS_SALES = pa.schema([("line_id", pa.int64()), ("business_date", pa.string()),
                       ("store_key", pa.int64()), ("net_sales_usd", pa.decimal128(18, 4)),
                       ("loaded_at", pa.timestamp("us"))])
STORE_MASTER = pa.schema([("store_key", pa.int64()), ("store_name", pa.string()),
                          ("state", pa.string()), ("record_no", pa.int64()),
                          ("updated_at", pa.timestamp("us"))])
PROMO_PERIODS = pa.schema([("promo_row", pa.int64()), ("start_date", pa.string()),
                           ("end_date", pa.string()), ("promo_type", pa.string()),
                           ("offer", pa.string()), ("item", pa.string()),
                           ("cash_amount", pa.decimal128(18, 4)), ("percentage", pa.float64()),
                           ("platform", pa.string()), ("frequency", pa.string()),
                           ("day_of_week", pa.string()), ("channel", pa.string()),
                           ("coverage", pa.string()), ("regional_coverage", pa.string())])

LOADED = dt.datetime(2023, 3, 5, 6, 0)


def money(v):
    return None if v is None else decimal.Decimal(str(v)).quantize(decimal.Decimal("0.0001"))


def sale(line_id, date_text, store, amount, loaded=LOADED):
    return {"line_id": line_id, "business_date": date_text, "store_key": store,
            "net_sales_usd": money(amount), "loaded_at": loaded}


def store(key, name, record_no, state="CA"):
    return {"store_key": key, "store_name": name, "state": state, "record_no": record_no,
            "updated_at": LOADED + dt.timedelta(hours=record_no)}


def promo(row, start, end, platform):
    return {"promo_row": row, "start_date": start, "end_date": end, "promo_type": "Free Item",
            "offer": "Side", "item": "Fries", "cash_amount": money(0), "percentage": 0.0,
            "platform": platform, "frequency": "Daily", "day_of_week": None,
            "channel": "Delivery", "coverage": "National", "regional_coverage": "USA"}


def write_tables(folder: str, sales=(), stores=(), promos=()) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, schema, rows in (("pos_sales", POS_SALES, sales), ("store_master", STORE_MASTER, stores),
                               ("promo_periods", PROMO_PERIODS, promos)):
        table = pa.Table.from_pylist(list(rows), schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
