"""The ticket timeline when one store-day holds most of the tickets.

All rows are made up for the test.
"""

from __future__ import annotations

import random

from storecast.plans.sales import reports as sales
from tests.tables import sale, write_tables


def test_hot_store_day_is_ranked_across_partitions(spark, tmp_path):
    rnd = random.Random(7)
    ids = rnd.sample(range(1, 10_000_000), 3000)
    rows = [sale(i, "2023-03-01", 5, 1) for i in ids[:2000]]
    rows += [sale(i, rnd.choice(["2023-02-27", "3/2/2023", None, "bad"]), rnd.choice([5, 6]), 2)
             for i in ids[2000:]]
    rows += [sale(ids[0], "2023-03-01", 5, 1)]  # a re-sent copy
    folder = write_tables(str(tmp_path), rows)

    got = {r.line_id: (r.store_key, r.position)
           for r in sales.store_sales_timeline(spark, folder).collect()}

    parsed = {"2023-03-01": "2023-03-01", "2023-02-27": "2023-02-27", "3/2/2023": "2023-03-02"}
    distinct = {r["line_id"]: r for r in rows}
    expected = {}
    for store in (5, 6):
        mine = [r for r in distinct.values() if r["store_key"] == store]
        mine.sort(key=lambda r: (parsed.get(r["business_date"]) is None,
                                 parsed.get(r["business_date"]) or "", r["line_id"]))
        for pos, r in enumerate(mine, start=1):
            expected[r["line_id"]] = (store, pos)
    assert got == expected
