"""Physical plans: filters reach the scan, top-k avoids a full sort, no Python in the core."""

from playmart.operators import star
from playmart.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, small_dir):
    for job in (jobs.fct_songplays_job, jobs.weekly_plays_by_level_job, jobs.dim_time_job,
                jobs.load_type_coercion_job, jobs.sessionize_by_inactivity_job):
        text = plan_text(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_page_filter_reaches_the_scan(spark, small_dir):
    plays = star.build_songplays(jobs.staged_events(spark, small_dir), jobs.staged_songs(spark, small_dir))
    text = plan_text(plays)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in text


def test_top_artists_is_a_top_k(spark, small_dir):
    text = plan_text(jobs.top_artists_by_level_job(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_ranking_limits_groups_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.top_songs_by_level_job(spark, small_dir))
    assert "WindowGroupLimit" in text
