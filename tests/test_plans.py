from stayflow.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_avoid_nested_loops_and_row_udfs(spark, sf0001):
    for name in ("calendar_sync", "events_new", "ratings_attach", "event_overlap_pairs", "events_nearby", "booking_ingest"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "NestedLoopJoin" not in plan, name
        assert "CartesianProduct" not in plan, name
        assert "BatchEvalPython" not in plan, name


def test_extraction_runs_in_the_jvm(spark, sf0001):
    plan = _plan(jobs.booking_extract(spark, sf0001))
    assert "Python" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    def rows(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(tuple(str(x) for x in r) for r in jobs.booking_quality(spark, sf0001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert rows(1) == rows(13)


def test_mail_bodies_are_decoded_in_one_place(spark, sf0001):
    plan = jobs.yearless_stays(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len([step for step in plan.splitlines() if "unbase64" in step]) == 1
