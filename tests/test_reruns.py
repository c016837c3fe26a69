"""Jobs that keep their results follow their input."""

import datetime as dt

import pytest

from minekit import workspace
from minekit.plans import feeds, rentals
from minekit.sources import sinks


def baskets(spark, folder, lines):
    rows = [("f", n, line) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.mode("overwrite").parquet(f"{folder}/basket_lines.parquet")


def test_a_changed_table_gives_a_new_result(spark, scratch):
    baskets(spark, scratch, ["a,b", "a,b"])
    first = feeds.frequent_itemsets_job(spark, scratch, s=0.5)
    assert sorted(sorted(r["items"]) for r in first.collect()) == [["a"], ["a", "b"], ["b"]]
    baskets(spark, scratch, ["c", "c"])
    assert [r["items"] for r in feeds.frequent_itemsets_job(spark, scratch, s=0.5).collect()] == [["c"]]


def test_stored_state_is_void_only_when_the_tables_of_the_job_change(spark, scratch):
    baskets(spark, scratch, ["a"])
    first = workspace.job_dir(spark, "job", ["basket_lines"], data=scratch)
    spark.range(3).write.parquet(f"{scratch}/other.parquet")
    assert workspace.job_dir(spark, "job", ["basket_lines"], data=scratch) == first
    baskets(spark, scratch, ["a", "b"])
    assert workspace.job_dir(spark, "job", ["basket_lines"], data=scratch) != first


@pytest.mark.parametrize("job", [rentals.ratings_upsert])
def test_current_ratings_follow_a_replaced_and_a_growing_table(spark, scratch, job):
    def write(members, mode):
        at = dt.datetime(2024, 1, 1)
        rows = [(10 * m, m, 5, 4, at, at, "tv") for m in members]
        schema = "rating_id long, member_id long, film_id long, stars int, rated_at timestamp, ingested_at timestamp, client string"
        spark.createDataFrame(rows, schema).write.mode(mode).parquet(f"{scratch}/ratings.parquet")

    def members():
        return sorted(r["member_id"] for r in job(spark, scratch).collect())

    write([1, 2], "overwrite")
    assert members() == [1, 2]
    write([1, 3], "overwrite")  # as many rows on the same day
    assert members() == [1, 3]
    write([4], "append")
    assert members() == [1, 3, 4]


def test_a_stopped_run_writes_its_text_file_later(spark, scratch, monkeypatch):
    baskets(spark, scratch, ["a,b", "a,b"])
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "write_itemsets", lambda *a, **b: None)
        feeds.frequent_itemsets_job(spark, scratch, s=0.5)
    assert [r["line"] for r in feeds.itemset_csv_lines(spark, scratch, s=0.5).orderBy("position").collect()] == ["a", "a,b", "b"]


def test_a_trace_keeps_the_name_of_its_file(spark, scratch):
    trace = spark.createDataFrame([("007", 1, 0.5)], "file string, iteration int, rmse double")
    assert [tuple(r) for r in sinks.write_rmse_trace(trace, f"{scratch}/trace").collect()] == [("007", 1, "0.5000")]
