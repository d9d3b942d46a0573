"""The capture tables as SQL table functions: named arguments, CTEs,
subqueries and DESCRIBE, checked against the DataFrame operators."""

from __future__ import annotations

import datetime as dt

import pytest

from crawlframe.captures import crawl_captures
from crawlframe.operators import scope
from crawlframe.plans import inputs
from crawlframe.plans.sql_functions import register_capture_functions


def test_table_functions(spark, root):
    register_capture_functions(spark, root)
    got = spark.sql(
        "WITH c AS (SELECT * FROM wayback_captures(url => '%.example.com', statuscode => 200)) SELECT line_id FROM c"
    )
    want = scope.url_domain(inputs.wb(spark, root), "example.com").where("statuscode = 200").select("line_id")
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in want.collect())
    capped = spark.sql("SELECT count(*) FROM (SELECT * FROM wayback_captures(url => 'example.org/%', max_results => 7))")
    assert capped.first()[0] == 7
    assert spark.sql("SELECT url_key('http://www.Example.com:80/a#x')").first()[0] == "com,example)/a"
    latest = spark.sql("SELECT DISTINCT crawl_id FROM crawl_captures(url => 'example.org')").collect()
    first = inputs.catalog(spark, root).orderBy("position").first()["id"]
    assert [r[0] for r in latest] in ([first], [])
    desc = spark.sql("DESCRIBE FUNCTION wayback_captures").collect()
    assert any("wayback_captures" in r[0] for r in desc)


@pytest.mark.parametrize("text", [
    "example.com", " example.org/% ", "%.example.com", "*.example.org/*", "%.com/news/%", "example.com/*a*", "%.com", "exam_le.com/%",
])
def test_scopes_are_those_of_the_python_calls(spark, root, text):
    register_capture_functions(spark, root)
    got = spark.sql("SELECT line_id FROM wayback_captures(url => :u)", {"u": text})
    want = inputs.wb(spark, root).where(scope.scope_condition(text)).select("line_id")
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in want.collect())


def test_crawls_are_chosen_as_in_the_python_call(spark, root):
    register_capture_functions(spark, root)
    names = [r.id for r in inputs.catalog(spark, root).where("to_ts IS NOT NULL").orderBy("position").limit(6).collect()][2:5]
    several = spark.sql(f"SELECT line_id FROM crawl_captures(crawl_ids => array({', '.join(map(repr, names))}))")
    want = crawl_captures(spark, root, crawl_ids=names)
    assert sorted(r[0] for r in several.collect()) == sorted(r.line_id for r in want.collect()) != []
    for first, last in (("2019-01-01", "2019-12-31"), ("1999-01-01", "1999-02-01")):
        got = spark.sql(f"SELECT line_id FROM crawl_captures(from_ts => TIMESTAMP '{first}', to_ts => TIMESTAMP '{last}')")
        want = crawl_captures(spark, root, from_ts=dt.datetime.fromisoformat(first), to_ts=dt.datetime.fromisoformat(last))
        assert sorted(r[0] for r in got.collect()) == sorted(r.line_id for r in want.collect())


def test_large_caps_are_applied_before_the_shuffle(spark, root):
    register_capture_functions(spark, root)
    plan = spark.sql("SELECT * FROM wayback_captures(max_results => 5000)")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject(limit=5000" in plan
