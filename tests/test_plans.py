"""Physical plans: pruning, partial aggregation and join strategies."""

from canvass import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_planning_never_reads_file_bodies(spark, sf_dir):
    text = _formatted(jobs.plan_crawl(spark, sf_dir))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and not any("body" in s for s in schemas)


def test_newest_row_per_place_is_a_partial_aggregate(spark, sf_dir):
    text = _formatted(jobs.build_leads(spark, sf_dir))
    assert "Window" not in text
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2


def test_call_list_rank_has_no_window_over_leads(spark, sf_dir):
    df = jobs.call_list(spark, sf_dir)
    windows = [line for line in _formatted(df).splitlines() if line.startswith("Arguments") and "_offset" in line
               or "windowspecdefinition" in line.lower()]
    assert all("_part" in w for w in windows)
    ranks = sorted(r["rank"] for r in df.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_nearby_search_has_no_nested_loop(spark, sf_dir):
    from canvass.operators import search
    from canvass.operators import staging as S
    from canvass.sources import tables as T
    places = S.stage_places(T.landed_places(spark, sf_dir))
    matches = search.nearby_matches(search.search_requests(T.grid_cells(spark, sf_dir)), places)
    for df in (matches, jobs.nearby_search(spark, sf_dir)):
        assert "NestedLoop" not in _plan(df) and "Cartesian" not in _plan(df)
    assert "Join" in _plan(matches)


def test_only_remote_fetch_runs_python(spark, sf_dir):
    for name in ["build_leads", "nearby_search", "cover_polygon", "leads_by_area", "read_archive"]:
        text = _plan(getattr(jobs, name)(spark, sf_dir))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_top_leads_per_area_limits_each_group_before_the_shuffle(spark, sf_dir):
    lines = _formatted(jobs.top_leads_per_area(spark, sf_dir)).splitlines()
    tree = [line for line in lines if "WindowGroupLimit" in line or "Exchange" in line]
    limits = [i for i, line in enumerate(tree) if "WindowGroupLimit" in line]
    assert len(limits) >= 2 and any("Exchange" in line for line in tree[limits[0]:limits[-1]])


def test_nearby_search_limits_each_request_before_the_shuffle(spark, sf_dir):
    text = _formatted(jobs.nearby_search(spark, sf_dir))
    assert text.count("WindowGroupLimit") >= 2
