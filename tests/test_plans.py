"""Plan checks: filters reach the scan, columns are pruned, features stay in the JVM."""

from matchlens.plans import features, reports
from matchlens.sources.schemas import SLOTS
from matchlens.sources.tables import MatchTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_horizon_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = plan_of(reports.peak_stats(spark, data_dir))
    assert "PushedFilters: [IsNotNull(times), LessThanOrEqual(times,600)]" in plan


def test_first_blood_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(reports.first_blood(spark, data_dir))
    assert "ReadSchema: struct<match_id:bigint,time:int,subtype:string,slot:int>" in plan


def test_feature_plans_have_no_python_evaluation(spark, data_dir):
    t = MatchTables(spark, data_dir)
    for fs in features.FEATURE_SETS:
        plan = plan_of(features.feature_matrix(t, fs))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (fs, node)


def test_timeline_windows_are_partitioned(spark, data_dir):
    for job in (reports.gold_deltas, reports.validate_player_time, reports.gold_growth):
        plan = plan_of(job(spark, data_dir))
        assert "SinglePartition" not in plan, job.__name__


def test_repeats_are_dropped_over_needed_columns_only(spark, data_dir):
    picks = {"match_id", "player_slot", "account_id", "hero_id"}
    gold = {"match_id", "times", *[f"gold_t_{slot}" for slot in SLOTS]}
    deaths = {"match_id", "row_seq", "player_slot", "deaths"}
    for job, needed in ((reports.fight_deaths, deaths), (reports.assign_team, picks), (reports.player_roles, picks),
                        (reports.hero_matchups, picks), (reports.gold_deltas, gold), (reports.select_metric, gold)):
        scans = job(spark, data_dir)._jdf.queryExecution().sparkPlan().collectLeaves()
        columns = [set(scans.apply(i).requiredSchema().fieldNames()) for i in range(scans.size())]
        tables = [names for names in columns if names & {"player_slot", "gold_t_0"}]
        assert tables and all(names <= needed for names in tables), (job.__name__, columns)
