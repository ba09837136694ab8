"""Indexed pages equal sorted ones, read few files and follow rebuilt days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulseboard.plans import sale_pages, sales
from pulseboard.schemas import SALE_DETAIL_SCHEMA
from pulseboard.sources.sinks import empty_partitions, overwrite_partitions

DAY = "2026-03-05"


def detail(spark, n, day=DAY):
    """n rows of one day; every third belongs to one user, and ids don't sort as numbers do."""
    number = F.col("id")
    known = {
        "dt": F.lit(day),
        "user_id": F.when(number % 3 == 0, "7").otherwise((number * 37 % 101).cast("string")),
        "sku_id": number.cast("string"),
        "sku_name": F.when(number % 5 > 0, F.concat(F.lit("sku "), number)),
        "sku_num": number,
    }
    return spark.range(n).select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SALE_DETAIL_SCHEMA]
    )


@pytest.fixture
def paths(spark, tmp_path):
    table, index = str(tmp_path / "detail"), str(tmp_path / "pages")
    overwrite_partitions(detail(spark, 250).union(detail(spark, 30, "2026-03-06")), table, "dt")
    return table, index


def test_every_page_equals_the_sorted_one(spark, paths):
    table, index = paths
    sale_pages.index_pages(spark, table, index, DAY, rows_per_span=40)
    for offset, size in [(0, 10), (35, 10), (30, 100), (240, 20), (249, 10), (250, 10), (9999, 10)]:
        expected = sales.sale_detail_page(spark, "", DAY, offset=offset, page_size=size, table_path=table)
        found = sale_pages.indexed_page(spark, index, DAY, offset, size)
        assert found.columns == expected.columns
        assert found.collect() == expected.collect(), (offset, size)


def test_a_page_far_down_reads_its_own_span(spark, paths):
    table, index = paths
    sale_pages.index_pages(spark, table, index, DAY, rows_per_span=40)
    files = sale_pages.indexed_page(spark, index, DAY, 240, 10).inputFiles()
    assert len(files) == 1 and "span=6" in files[0]


def test_a_rebuilt_day_gets_new_pages_and_an_empty_one_none(spark, paths):
    table, index = paths
    sale_pages.index_pages(spark, table, index, DAY)
    before = sale_pages.indexed_page(spark, index, DAY)
    assert before.first().total == 250
    overwrite_partitions(detail(spark, 12), table, "dt")
    sale_pages.index_pages(spark, table, index, DAY)
    assert [r.total for r in sale_pages.indexed_page(spark, index, DAY, 10).collect()] == [12, 12]
    assert before.first().total == 250  # a reader of the earlier build goes on
    empty_partitions(detail(spark, 0), table, "dt", [DAY])
    sale_pages.index_pages(spark, table, index, DAY)
    assert sale_pages.indexed_page(spark, index, DAY).collect() == []


def test_missing_indexes_and_wrong_pages_are_errors(spark, paths):
    table, index = paths
    with pytest.raises(ValueError, match="no page index"):
        sale_pages.indexed_page(spark, index, DAY)
    sale_pages.index_pages(spark, table, index, DAY)
    with pytest.raises(ValueError, match="no page index"):
        sale_pages.indexed_page(spark, index, "2026-03-06")
    with pytest.raises(ValueError, match="page size"):
        sale_pages.indexed_page(spark, index, DAY, 0, 11)
    with pytest.raises(ValueError, match="offset"):
        sale_pages.indexed_page(spark, index, DAY, -1)


def test_last_page_of_the_latest_day(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    found = sale_pages.last_sale_page(spark, data_dir).collect()
    total = found[0].total
    expected = sales.sale_detail_page(spark, data_dir, offset=total - len(found))
    assert 1 <= len(found) <= 10 and found == expected.collect()
