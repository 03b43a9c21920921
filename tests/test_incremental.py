"""Incremental joins and jobs: golden runs and multi-run laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postmood.operators.audits import coverage
from postmood.operators.incremental import match_status_join, new_rows
from postmood.operators.model import FixedScorer
from postmood.plans import jobs, scoring
from postmood.schemas import PROCESSED_POSTS
from postmood.sources.tables import ParquetTable, TableFolder

T0 = dt.datetime(2026, 3, 1)


def _frame(spark, ids):
    return spark.createDataFrame([(f"t{i}", i, T0) for i in ids], PROCESSED_POSTS)


def _ids(df):
    return sorted((r.id for r in df.collect()), key=lambda x: (x is not None, x))


def test_golden_runs(spark):
    assert _ids(new_rows(_frame(spark, [1, 2]), _frame(spark, []))) == [1, 2]
    assert _ids(new_rows(_frame(spark, [1, 2]), _frame(spark, [1, 2]))) == []
    assert _ids(new_rows(_frame(spark, [1, 2, 3]), _frame(spark, [1, 2]))) == [3]
    assert _ids(new_rows(_frame(spark, [None, 1, 2, 2]), _frame(spark, [None, 1, 1]))) == [2, 2]
    assert _ids(new_rows(_frame(spark, [None, 1]), _frame(spark, [1]))) == [None]


def test_left_only_rows_are_the_unprocessed_rows(spark, tables):
    joined = scoring.raw_vs_processed(spark, tables)
    left_only = joined.where(F.col("merge_status") == "left_only").select("text", "id", "timestamp")
    assert left_only.exceptAll(scoring.unprocessed_rows(spark, tables)).count() == 0
    assert scoring.unprocessed_rows(spark, tables).exceptAll(left_only).count() == 0


def test_match_status_multiplies_repeated_ids(spark):
    left = _frame(spark, [1, None, 3])
    right = _frame(spark, [1, 1, None])
    out = match_status_join(left, right).collect()
    assert sorted((r.id is None, r.merge_status) for r in out) == [
        (False, "both"), (False, "both"), (False, "left_only"), (True, "both")
    ]


def test_many_rows_without_an_id(spark):
    left = spark.range(500).select(F.col("id").cast("string").alias("text"), F.lit(None).cast("bigint").alias("id"), F.lit(T0).alias("timestamp"))
    alone = match_status_join(left, _frame(spark, [1, 2]))
    assert alone.count() == 500 and alone.where("merge_status = 'both'").count() == 0
    matched = match_status_join(left, _frame(spark, [None, None, 1]))
    assert matched.where("merge_status = 'both'").count() == 1000 == matched.count()


def test_only_ids_are_compared(spark):
    compared = []
    new_rows(_frame(spark, [1, 2]), _frame(spark, [1]), stage=lambda keys: compared.append(keys) or keys)
    assert [keys.columns for keys in compared] == [["id"]] and _ids(compared[0]) == [2]


def test_ids_are_counted_by_the_tables_that_hold_them(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id bigint")
    got = coverage(raw=ids(1, 1, 2, None, 5), processed=ids(2, 3), predicted=ids()).collect()
    assert sorted(map(tuple, got)) == [(False, True, False, 1, 3, 3), (True, False, False, 2, 1, 5), (True, True, False, 1, 2, 2)]


def test_plans_use_anti_joins_and_no_python(spark, tables):
    plan = scoring.unprocessed_rows(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    cleaned = scoring.training_table(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in cleaned and "ArrowEval" not in cleaned


def test_clean_job_first_run_then_rerun(spark, tables, scratch_dir):
    raw = TableFolder(tables).table("raw_posts")
    processed = ParquetTable(f"{scratch_dir}/processed")
    first = jobs.incremental_clean(spark, raw, processed)
    n = first.count()
    assert n > 0 and processed.read(spark).count() == n
    again = jobs.incremental_clean(spark, raw, processed)
    assert again.count() == 0
    assert processed.read(spark).count() == n


def test_score_job_compares_against_predictions(spark, tables, scratch_dir):
    processed = TableFolder(tables).table("processed_posts")
    predicted = ParquetTable(f"{scratch_dir}/predicted")
    first = jobs.incremental_score(spark, processed, predicted, FixedScorer())
    assert first.count() == processed.read(spark).count()
    assert jobs.incremental_score(spark, processed, predicted, FixedScorer()).count() == 0


def test_refresh_appends_nothing_on_second_run(spark, tables, scratch_dir):
    folder = TableFolder(tables)
    processed = ParquetTable(f"{scratch_dir}/processed")
    predicted = ParquetTable(f"{scratch_dir}/predicted")
    processed.replace(folder.read(spark, "processed_posts"))
    predicted.replace(folder.read(spark, "predicted_posts"))
    first = jobs.refresh(spark, folder.table("raw_posts"), processed, predicted, scorer=FixedScorer())
    assert first.count() > 0
    second = jobs.refresh(spark, folder.table("raw_posts"), processed, predicted, scorer=FixedScorer())
    assert second.count() == 0
