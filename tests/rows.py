"""Small hand-made inputs shaped like the stored feeds."""

import datetime as dt

from tickerlake import schemas

D = dt.date


def market_rows(spark, rows):
    """Rows given as dicts; absent fields are null."""
    names = schemas.MARKET_FEED.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.MARKET_FEED)


def filing_rows(spark, rows):
    names = schemas.FILING_FEED.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.FILING_FEED)


def silver_rows(spark, rows):
    names = schemas.SILVER_PRICES.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.SILVER_PRICES)


def m(seq, batch, symbol, price=None, day=D(2026, 4, 21), ingest=D(2026, 4, 21), **kw):
    row = dict(arrival_seq=seq, batch_seq=batch, ingestion_date=ingest, symbol=symbol, price=price,
               volume=kw.pop("volume", 100), price_date=day, extracted_at=kw.pop("extracted_at", "2026-04-21T20:00:00Z"))
    row.update(kw)
    return row
