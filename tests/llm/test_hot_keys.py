"""Test that skewed join keys (URLs, license notices, directories) are salted without dropping or duplicating rows."""

import pytest
from pyspark.sql import functions as F

from conclave.llm import licenses, url_filter
from conclave.runtime import joins
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import by_id, with_conflicting_columns

SLICE_ROWS = 20


@pytest.fixture
def largest_slices(monkeypatch) -> list[int]:
    """Record the row count of the largest (key, salt) group in each salted join."""
    sizes, original_deal = [], joins.HotKeys.deal

    def salt_and_record_size(hot_keys, df):
        salted_df = original_deal(hot_keys, df)
        sizes.append(
            salted_df.groupBy(*hot_keys.keys, "_slice")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return salted_df

    monkeypatch.setattr(joins, "SLICE_ROWS", SLICE_ROWS)
    monkeypatch.setattr(joins.HotKeys, "deal", salt_and_record_size)
    return sizes


@pytest.mark.parametrize("key", ["page_id", "serial"])
def test_salts_skewed_urls(spark, largest_slices, key):
    urls = {
        i: [None, "http://example.net/", f"http://example.org/{i}"][i % 3]
        for i in range(300)
    }
    pages_df = with_conflicting_columns(
        create_small_dataframe(f"{key} long, url string", urls.items())
    )
    pages_df = pages_df.selectExpr("*", "7 AS _slice", "map(1, 2) AS page")
    rules_df = create_small_dataframe(
        "tokens array<string>, verdict string, support double, confidence double", []
    )
    actual = by_id(
        url_filter.classify_pages(
            pages_df, url_filter.create_site_list(spark, [("block", "net/")]), rules_df
        ),
        key,
    )
    expected = {
        i: (url, "block" if i % 3 == 1 else "allow", 7) for i, url in urls.items()
    }
    assert {
        i: (row["url"], row["verdict"], row["_slice"]) for i, row in actual.items()
    } == expected
    assert len(largest_slices) == 1 and largest_slices[0] < 2 * SLICE_ROWS


def test_salts_skewed_license_notice_and_directory(largest_slices):
    files = [
        (i, f"a/b/{i}.c", "// SPDX-License-Identifier: Apache-2.0" if i % 2 else "")
        for i in range(200)
    ]
    files.append((200, "a/LICENSE", "Released under the MIT License."))
    actual = by_id(
        licenses.scan_licenses(
            create_small_dataframe("doc_id long, path string, text string", files)
        )
    )
    assert [actual[i]["license"] for i in range(201)] == ["MIT", "Apache-2.0"] * 100 + [
        "MIT"
    ]
    assert len(largest_slices) == 2 and max(largest_slices) < 2 * SLICE_ROWS
