"""Listings in files with the export's titles, in CSV and Parquet."""

from __future__ import annotations

import datetime as dt

import pytest

from fareband.sources import schema as S
from fareband.sources.tables import MISSING_TEXT, read_listing_export, read_listings

TITLES = list(S.LISTING_TITLES)
# Made-up rows in the order of the titles.
ROWS = [
    ["Acme", "12", "2026-03-25", "10:00:00", "3/40", "1.0", "1.0", "NA", "AC Seater", "499.5", "4.4", "120", "300", "4", "40"],
    ["null", "12.0", "46106", "10:30", "n/a", "", "1.0", "1.0", "Sleeper", "1d", "NaN", "1e2", " 310 ", "junk", "40"],
]


def _csv(folder, titles, rows):
    path = folder / "listings.csv"
    path.write_text("\n".join(",".join(r) for r in [titles, *rows]) + "\n")
    return str(path)


def test_csv_with_titles(spark, tmp_path):
    df = read_listings(spark, _csv(tmp_path, TITLES, ROWS), "csv")
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in S.LISTINGS]
    first, second = df.orderBy("source_row_id").collect()
    assert (first.operator, first.route_number, first.price, first.is_sleeper) == ("Acme", 12, 499.5, None)
    assert second.departure_date == first.departure_date == dt.date(2026, 3, 25)
    assert (second.operator, second.route_number, second.srp_rank_text) == (None, 12, None)
    assert (second.price, second.rating, second.reviews, second.duration_min, second.available_seats) == (None, None, 100.0, 310.0, None)
    assert first.extracted_at is None


def test_parquet_with_titles_equals_csv(spark, tmp_path):
    path = _csv(tmp_path, TITLES, ROWS)
    spark.read.option("header", True).csv(path).write.parquet(str(tmp_path / "listings.parquet"))
    assert read_listings(spark, str(tmp_path / "listings.parquet")).collect() == read_listings(spark, path, "csv").collect()


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_missing_column_is_an_error(spark, tmp_path, fmt):
    path = _csv(tmp_path, TITLES[:-1], [r[:-1] for r in ROWS])
    if fmt == "parquet":
        spark.read.option("header", True).csv(path).write.parquet(str(tmp_path / "listings.parquet"))
        path = str(tmp_path / "listings.parquet")
    with pytest.raises(ValueError, match="total_seats"):
        read_listings(spark, path, fmt)


def quoted(*values: str) -> list[str]:
    return ['"' + v.replace('"', '""') + '"' for v in values]


def row(**changed: str) -> list[str]:
    return quoted(*[changed.get(name, value) for name, value in zip(S.LISTING_TITLES.values(), ROWS[0])])


def test_text_returns_as_written(spark, tmp_path):
    texts = ['two\nlines', 'a\r\nb', 'say "hi", then go', '"', ' NA ', '   ', "back\\slash", 'comma, "quoted"\n"', "é\u00a0x", "Na", "none", "# no comment"]
    rows = [row(operator=t, bus_type=t, departure_time=t) for t in texts] + [row(operator=t, price=t) for t in MISSING_TEXT]
    got = read_listing_export(spark, _csv(tmp_path, quoted(*TITLES), rows)).orderBy("source_row_id").collect()
    assert [(r.operator, r.bus_type, r.departure_time) for r in got[: len(texts)]] == [(t, t, t) for t in texts]
    assert [(r.operator, r.price) for r in got[len(texts) :]] == [(None, None)] * len(MISSING_TEXT)


def test_titles_decide_not_positions(spark, tmp_path):
    order = [7, 3, 0, 14, 9, 1, 2, 4, 5, 6, 8, 10, 11, 12, 13]
    titles = ["price", "Notes (new)", *[TITLES[i] for i in order], "Fare.x"]
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    moved = [["1", "n", *[row()[i] for i in order], "2"]]
    got = read_listing_export(spark, _csv(tmp_path / "a", titles, moved)).collect()
    assert got == read_listing_export(spark, _csv(tmp_path / "b", TITLES, [row()])).collect()


def test_files_with_other_titles_are_an_error(spark, tmp_path):
    (tmp_path / "x").mkdir()
    (tmp_path / "x/1.csv").write_text("\n".join(",".join(r) for r in [TITLES, row()]))
    (tmp_path / "x/2.csv").write_text("\n".join(",".join(r) for r in [TITLES[::-1], row()[::-1]]))
    with pytest.raises(Exception, match="(?i)header"):
        read_listing_export(spark, str(tmp_path / "x")).collect()


@pytest.mark.parametrize("rank", ["n/a", "x", "12", "/40", ""])
def test_strict_ranks(spark, tmp_path, rank):
    path = _csv(tmp_path, TITLES, [row(), row(srp_rank_text=rank)])
    assert read_listing_export(spark, path).count() == 2
    with pytest.raises(ValueError, match="search rank"):
        read_listing_export(spark, path, strict=True)
    assert read_listing_export(spark, _csv(tmp_path, TITLES, [row()]), strict=True).count() == 1
