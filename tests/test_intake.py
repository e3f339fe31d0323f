"""Files as producers deliver them: JSON lines and CSV. All contents are made up, some broken on purpose."""

import datetime as dt
import json
import os

import pytest

from tickerlake import schemas
from tickerlake.plans import lakehouse_jobs
from tickerlake.sources.extract_lines import read_extract_lines
from tickerlake.sources.lakehouse import Lakehouse

HEADER = "ticker,company_name,sector,is_active,primary_exchange,asset_class,country_code,currency_code,listing_status,security_type,issuer_category,region,industry_group"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_malformed_lines_are_kept_whole_and_sound_ones_typed(spark, scratch):
    good = {"arrival_seq": 1, "batch_seq": 10, "ingestion_date": "2026-04-21", "symbol": " brk.b\t", "price": 1.5, "volume": 7, "price_date": "2026-04-20",
            "extracted_at": "", "venue": None}
    text = json.dumps(good)
    broken = [text[:-1], text.replace("1.5", '"n/a"'), text.replace(": 7", ": 7.5"), text.replace("2026-04-20", "soon"), "[1]", "no json", f"[{text}]"]
    for day, lines in (("2026-04-21", [text, *broken, text]), ("2026-04-22", ["{}"])):
        write(f"{scratch}/in/ingestion_date={day}/part.txt", "\n".join(lines) + "\n")
    lake = Lakehouse(f"{scratch}/lake")
    rows = lakehouse_jobs.market_line_intake(spark, f"{scratch}/in", lake).collect()
    sound = [r for r in rows if r["quarantine_reason"] is None]
    assert [(r["arrival_seq"], r["symbol"], r["price"], r["volume"], r["price_date"], r["extracted_at"]) for r in sound if r["arrival_seq"]] == 2 * [
        (1, " brk.b\t", 1.5, 7, dt.date(2026, 4, 20), "")]
    assert len(sound) == 3
    held = [r for r in rows if r["quarantine_reason"]]
    assert sorted(r["payload"] for r in held) == sorted(broken)
    assert all(r["ingestion_date"] == dt.date(2026, 4, 21) and r["arrival_seq"] is None and r["symbol"] is None for r in held)
    assert sorted(r["payload"] for r in spark.read.json(lake.quarantine("market_lines")).collect()) == sorted(broken)


def test_white_space_around_a_line_is_no_fault(spark, scratch):
    text = '{"arrival_seq": 1, "symbol": "A"}'
    sound = [text, f" \t{text}", f"{text}  ", f"{text}\u2028", "{}"]
    broken = ["{", "}", "", "  ", text[:-1], text[1:], f"{text},", f"\u00a0{text}", f"[{text}]", f"{{{text}}}"]
    write(f"{scratch}/in/ingestion_date=2026-04-21/part.txt", "\n".join(sound + broken) + "\n")
    rows = read_extract_lines(spark, f"{scratch}/in", schemas.MARKET_FEED)
    assert sorted(r["payload"] for r in rows.where("quarantine_reason IS NOT NULL").collect()) == sorted(broken)
    assert [r["arrival_seq"] for r in rows.where("quarantine_reason IS NULL").collect()] == [1, 1, 1, 1, None]
    # the braces are compared first; the pattern is left to lines that have white space around them
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.find("StartsWith(value") < plan.find("RLIKE(value")


def universe(spark, scratch, text):
    return lakehouse_jobs.universe_csv_load(spark, write(f"{scratch}/universe.csv", text), Lakehouse(f"{scratch}/lake"))


def test_csv_values_arrive_exactly_whatever_the_column_order(spark, scratch):
    names = HEADER.split(",")
    turned = [*names[3:], *names[:3]]
    record = dict.fromkeys(names, "") | {"ticker": "007", "company_name": ' "A, ""B""\nC" '.strip(), "sector": "null", "is_active": "false", "region": " NA "}
    rows = universe(spark, scratch, f"{','.join(turned)}\n{','.join(record[n] for n in turned)}\n").collect()
    (row,) = rows
    assert row.asDict() == dict.fromkeys(names) | {"ticker": "007", "company_name": 'A, "B"\nC', "sector": "null", "is_active": False, "region": " NA "}
    assert row.__fields__ == schemas.SECURITY_UNIVERSE.fieldNames()


@pytest.mark.parametrize("bad", [HEADER.replace("region,", "") + "\nT,,,,,,,,,,,\n", HEADER + "\nT,few\n", HEADER + "\nT" + "," * 13 + "\n",
                                 HEADER + "\nT,,,TRUE,,,,,,,,,\n"], ids=["missing column", "too few", "too many", "not a boolean"])
def test_a_bad_csv_file_leaves_the_earlier_table(spark, scratch, bad):
    universe(spark, scratch, HEADER + "\nOLD,,,true,,,,,,,,,\n")
    with pytest.raises(Exception):
        universe(spark, scratch, bad)
    lake = Lakehouse(f"{scratch}/lake")
    assert [r["ticker"] for r in lakehouse_jobs.stored_universe(spark, lake).collect()] == ["OLD"]
