from __future__ import annotations

import hashlib

from postlens.llm.archives import archived


def test_round_trip(spark):
    # Made-up pages: equal large and small payloads, odd addresses, missing values.
    big, hot = "<p>é\r\n\r\nWARC/1.1 " * 100, "<b>same</b>" * 100
    pages = [(1, "http://a/ b\n", big), (2, None, big), (9, "http://c", big + "."), (3, "x", "small"), (4, "x", "small"), (5, "x", None), (6, "x", ""),
             (-7, "x", "n" * 1000), (-8, "x", "n" * 1000), (None, "x", big), (None, "x", None), (9, "again", big + ".")]
    pages += [(100 + i, "http://hot", hot) for i in range(40)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(4)
    got = sorted((tuple(r)[:5] for r in archived(df).collect()), key=repr)
    first = {}
    for i, _, t in pages:
        if i is not None and len((t or "").encode()) >= 1000:
            first[t] = max(first.get(t, i), i)
    want = []
    for i, _, t in pages:
        data = (t or "").encode()
        refers = first[t] if len(data) >= 1000 and first[t] != i else None
        want.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if refers is None else "revisit", refers))
    assert got == sorted(want, key=repr)


def test_empty_table(spark):
    assert archived(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
