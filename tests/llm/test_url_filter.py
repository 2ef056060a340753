import datetime as dt

from triplake.llm.url_filter import filter_captures, host, validity_intervals


def day(n):
    return dt.datetime(2024, 1, n)


def test_hosts(spark):
    urls = {"http://a.Example.com/x?y=http://b.org": "a.example.com", "https://user:pw@b.org:8080": "b.org",
            "https://c.org./": "c.org", "no url": None, "": None, None: None, "ftp://d.org#e": "d.org", "http:///x": None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.h for r in rows.select("url", host("url").alias("h")).collect()} == urls


ENTRIES = [("bad.org", "adult", "add", day(5)), ("bad.org", "adult", "remove", day(10)), ("BAD.org", "adult", "add", day(20)),
           ("bad.org", "adult", "add", day(20)), ("sub.bad.org", "spam", "add", day(8)), ("sub.bad.org", "spam", "add", day(9)),
           ("gone.org", "spam", "add", day(3)), ("gone.org", "spam", "remove", day(3)),
           (None, "spam", "add", day(1)), ("x.org", "spam", "maybe", day(1)), ("y.org", None, "add", day(1))]


def entries(spark, rows=ENTRIES):
    return spark.createDataFrame(rows, "domain string, category string, action string, changed_at timestamp")


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    cases = [("http://bad.org/", 4, []), ("http://bad.org/", 5, ["adult"]), ("http://www.bad.org/", 9, ["adult"]),
             ("http://sub.bad.org/", 9, ["adult", "spam"]), ("http://sub.bad.org/", 10, ["spam"]),
             ("http://bad.org/", 25, ["adult"]), ("http://notbad.org/", 25, []), ("http://gone.org/", 4, []),
             ("http://y.org/", 4, [""]), ("http://x.org/", 4, []), ("nothing", 9, []), (None, 9, [])]
    captures = [(i, url, day(d), "x") for i, (url, d, _) in enumerate(cases)] + [(99, "http://bad.org/", None, "x")]
    rows = spark.createDataFrame(captures + captures[:2], "id int, url string, fetched_at timestamp, blocked string")
    got = filter_captures(rows, entries(spark)).collect()
    assert len(got) == len(captures) + 2
    assert {r.id: r.categories for r in got} == {**{i: c for i, (_, _, c) in enumerate(cases)}, 99: []}
    assert all(r.blocked == bool(r.categories) for r in got)
    assert filter_captures(rows, entries(spark, ENTRIES[:0])).filter("blocked").count() == 0
    assert filter_captures(rows.limit(0), entries(spark)).count() == 0


def test_intervals_of_one_entry_never_overlap(spark):
    rows = validity_intervals(entries(spark)).filter("domain = 'bad.org'").orderBy("since").collect()
    assert [(r.since, r.until) for r in rows] == [(day(5), day(10)), (day(20), None)]
