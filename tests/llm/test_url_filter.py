"""URL filters over made-up captures and list entries."""

from datetime import datetime

from cohortflow.llm.url_filter import filter_urls, validity

ENTRIES = "list string, pattern string, listed boolean, dated timestamp"


def day(n):
    return datetime(2024, 1, n)


def test_blocked_only_while_listed(spark):
    entries = spark.createDataFrame(
        [
            ("spam", "Bad.example", True, day(5)), ("spam", "bad.example", True, day(7)), ("spam", "bad.example", False, day(10)), ("spam", "bad.example", True, day(20)),
            ("ads", "ok.example/ads", True, day(1)), ("ads", "tie.example", True, day(1)), ("ads", "tie.example", False, day(1)), ("ads", None, True, day(1)),
        ],
        ENTRIES,
    )
    urls = [
        ("http://bad.example/x", 4, []), ("http://bad.example/x", 5, ["spam:bad.example"]), ("https://u:p@www.BAD.example.:80?q", 9, ["spam:bad.example"]),
        ("http://bad.example", 10, []), ("http://bad.example", 25, ["spam:bad.example"]), ("http://notbad.example", 25, []),
        ("http://ok.example/ads/1?x=/y", 3, ["ads:ok.example/ads"]), ("http://ok.example/adsense", 3, []), ("http://tie.example", 3, []), ("no url", 3, []), (None, 3, []), ("http://bad.example", None, []),
    ]
    rows = [(i, url, n and day(n), "clash") for i, (url, n, _) in enumerate(urls)]
    captures = spark.createDataFrame([*rows, (None, "http://bad.example", day(25), "clash")], "capture_id long, url string, fetched_at timestamp, pattern string")
    found = filter_urls(captures, entries).collect()
    assert {r.capture_id: r.blocked_by for r in found if r.capture_id is not None} == {i: by for i, (_, _, by) in enumerate(urls)}
    assert len(found) == len(urls) + 1 and all(r.blocked == bool(r.blocked_by) for r in found)
    assert not filter_urls(captures, entries.limit(0)).where("blocked").count() and not validity(entries.limit(0)).count()
