"""Published versions: incomplete lines set aside, feeds merged, stopped runs. All order lines are made up for the tests."""

import os
from datetime import datetime

import pytest

from orderstar.operators.cleaning import clean_lines
from orderstar.operators.quality import DataQualityError
from orderstar.plans import jobs
from orderstar.plans import merge_load as ML
from orderstar.plans import sales as S
from orderstar.sources import warehouse as W

FIELDS = ("SalesOrderNumber string, SalesOrderLineNumber bigint, OrderDate string, CustomerName string, EmailAddress string, "
          "Item string, Quantity string, UnitPrice string, TaxAmount string")
LINES = [
    (1, "SO1", 1, "2024-01-05", "Ann", "ann@x.org", "Tent, L", "1", "10", "1"),
    (2, "SO1", 2, "2024-01-05", "Ann", "ann@x.org", "Rope", "2", "3", "0"),
    (3, "SO2", 1, "2024-02-01", "Bob", None, "Tent, S", "1", "9", "NA"),
    (4, "SO3", 1, "2024-01-04", "Cy", "N/A", "Axe", "1", "20", "2"),
    (5, None, 1, "2024-03-01", "Di", "di@x.org", "Axe", "1", "20", "2"),
    (6, "SO2", 1, "2024-02-01", "Bob", None, "Tent, S", "1", "9", "0.5"),
]


def raw(spark, lines=LINES):
    return spark.createDataFrame(lines, "_seq bigint, " + FIELDS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def tables(spark, root):
    return {n: rows(df) for n, df in W.read_published(spark, root, S.STAR_TABLES).items()}


def test_incomplete_lines_are_set_aside(spark, tmp_path):
    root = str(tmp_path)
    first = S.run_job(spark, raw(spark), root, min_row_count=3, set_incomplete_aside=True)
    assert tables(spark, root) == {
        "dim_customer": [(1, "Ann", "ann@x.org"), (2, "Cy", None)],
        "dim_product": [(1, "Tent, L", "Tent", "L"), (2, "Rope", "Rope", None), (3, "Axe", "Axe", None)],
        "dim_date": [(1, datetime(2024, 1, 4), 2024, 1, 1, "Thursday"), (2, datetime(2024, 1, 5), 2024, 1, 1, "Friday")],
        "fact_sales": [("SO1", 1, 2, 1, 1, 1.0, 10.0, 1.0, 11.0), ("SO1", 2, 2, 1, 2, 2.0, 3.0, 0.0, 6.0), ("SO3", 1, 1, 2, 3, 1.0, 20.0, 2.0, 22.0)]}
    aside = spark.read.parquet(f"{W.quarantine_path(root, first.version.rsplit('/', 1)[1])}/incomplete_lines")
    assert rows(aside.select("_seq", "missing")) == [(3, ["TaxAmount"]), (5, ["SalesOrderNumber"])]
    assert first.counts == {"extract": 6, "clean_lines": 5, "dim_customer": 2, "dim_product": 3, "dim_date": 2, "fact_sales": 3,
                            "monthly_revenue": 1, "top_products": 3}
    assert rows(spark.read.parquet(f"{first.version}/run_metrics")) == sorted(first.counts.items())


def test_only_the_current_version_is_left_in_storage(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    old = S.run_job(spark, raw(spark), root, min_row_count=1, max_null_fraction=1.0)
    stopped = W.begin_version(root)
    W.write_table(raw(spark), f"{stopped}/dim_customer")
    os.makedirs(f"{root}/versions/of-another-process")
    checkpoints = set(os.listdir(jobs.ensure_checkpoint_dir(spark).removeprefix("file:")))
    new = S.run_job(spark, raw(spark), root, min_row_count=1, max_null_fraction=1.0)
    left = set(os.listdir(jobs.ensure_checkpoint_dir(spark).removeprefix("file:"))) - checkpoints
    assert not [name for name in left if name.startswith("table-")]  # intermediate tables are gone
    assert W.remove_replaced(spark, root) == ["of-another-process"]
    assert not os.path.exists(old.version) and not os.path.exists(stopped)
    assert {n for n in os.listdir(f"{root}/versions")} == {os.path.basename(new.version), "of-another-process"}
    with pytest.raises(DataQualityError, match="min_rows"):
        S.run_job(spark, raw(spark), root, min_row_count=4, set_incomplete_aside=True)
    assert W.current_version(spark, root) == os.path.basename(new.version)


def test_amounts_out_of_range_fail_the_run_by_name(spark, tmp_path):
    root = str(tmp_path)
    huge = [(7, "SO7", 1, "2024-01-05", "Ann", "ann@x.org", "Zip", "1", "1e60", "0"), (8, "SO8", 1, "2024-01-05", "Ann", "ann@x.org", "Zip", "1e200", "1e200", "0")]
    run = S.run_job(spark, raw(spark, LINES[:2] + huge), root, min_row_count=1, raise_on_failure=False)
    assert run.version is None and "amount_range" in str(run.error)
    [quarantined] = os.listdir(f"{root}/quarantine")
    assert sorted(r["_seq"] for r in spark.read.parquet(f"{root}/quarantine/{quarantined}/out_of_range_lines").collect()) == [7, 8]
    aside = S.publish_plausible(spark, clean_lines(raw(spark, LINES[:2] + huge + [(9, "SO9", 1, "2024-01-05", "Ann", None, "Tent, L", "1", "101", "0")])), root)
    assert rows(aside.select("_seq", "reason", "usual_price")) == [(7, "amount", 1e60), (8, "amount", 1e60), (9, "price", 10.0)]
    version = W.version_path(root, W.current_version(spark, root))
    assert rows(spark.read.csv(f"{version}/reports/monthly_revenue.csv", header=True)) == [("2024", "1", "17")]


def changes(spark, *feed):
    return spark.createDataFrame([(i, f"2024-05-{day:02} 00:00:00", op, *line) for i, day, op, line in feed],
                                 "change_id bigint, changed_at string, op string, " + FIELDS).withColumn(
        "changed_at", jobs.F.col("changed_at").cast("timestamp_ntz"))


FEED = [
    (10, 2, "upsert", ("SO9", 1, "2024-01-01", "Zoe", None, "Kayak", "1", "100", "0")),
    (7, 1, " UPSERT", ("SO1", 2, "2024-06-01", "Yan", None, "Rope", "3", "3", "0")),
    (8, 1, "delete", ("SO3", 1, *[None] * 7)),
    (9, 3, "upsert", ("SO8", 1, "2023-12-31", "Ann", "ann@x.org", "Zip", "1", "1", "0")),
    (11, 3, "replace", ("SO1", 1, *[None] * 7)),
]


def test_surrogate_keys_last_from_load_to_load(spark, tmp_path):
    root = str(tmp_path)
    S.publish_star(spark, S.build_star(raw(spark, LINES[:2] + LINES[3:4])), root)
    before = tables(spark, root)
    merged = ML.merge_feed(spark, changes(spark, *FEED), root, min_row_count=4)
    after = tables(spark, root)
    assert set(before["dim_customer"]) <= set(after["dim_customer"])
    assert after["dim_customer"][2:] == [(3, "Yan", None), (4, "Zoe", None)]
    assert [r[:2] for r in after["dim_product"]] == [(1, "Tent, L"), (2, "Rope"), (3, "Axe"), (4, "Zip"), (5, "Kayak")]
    assert [(r[0], str(r[1])[:10]) for r in after["dim_date"]] == [
        (1, "2024-01-04"), (2, "2024-01-05"), (3, "2023-12-31"), (4, "2024-01-01"), (5, "2024-06-01")]
    assert after["fact_sales"] == rows(merged.fact) == [
        ("SO1", 1, 2, 1, 1, 1.0, 10.0, 1.0, 11.0), ("SO1", 2, 5, 3, 2, 3.0, 3.0, 0.0, 9.0),
        ("SO8", 1, 3, 1, 4, 1.0, 1.0, 0.0, 1.0), ("SO9", 1, 4, 4, 5, 1.0, 100.0, 0.0, 100.0)]
    unknown = spark.read.parquet(f"{W.quarantine_path(root, merged.version.rsplit('/', 1)[1])}/unknown_changes")
    assert [r["change_id"] for r in unknown.collect()] == [11]

    again = ML.merge_feed(spark, changes(spark, *FEED), root, min_row_count=4)
    late = (6, 1, "upsert", ("SO9", 1, "2022-01-01", "Old", None, "Old", "1", "1", "0"))
    ML.merge_feed(spark, changes(spark, late), root, min_row_count=4)
    assert rows(again.fact) == after["fact_sales"] and tables(spark, root) == after

    nothing = ML.merge_feed(spark, changes(spark, (20, 9, "delete", ("SO9", 1, *[None] * 7))), root, min_row_count=4)
    assert nothing.version is None and "min_rows" in str(nothing.error) and nothing.fact.count() == 3
    assert tables(spark, root) == after


def test_a_rerun_after_a_stop_publishes_what_one_run_would(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    whole = jobs.full_run(spark, folder, str(tmp_path / "whole"), max_null_fraction=1.0)
    rerun = jobs.restart_after_stop(spark, folder, str(tmp_path / "stopped"), max_null_fraction=1.0)
    assert rows(whole) == rows(rerun) and all(r["passed"] for r in whole.collect())
    assert tables(spark, str(tmp_path / "whole")) == tables(spark, str(tmp_path / "stopped"))


def aside(spark, root):
    [run] = os.listdir(root / "quarantine")
    return {name: spark.read.parquet(str(root / "quarantine" / run / name)) for name in os.listdir(root / "quarantine" / run)}


def test_scan_stores_records_and_sets_bad_files_and_rows_aside(spark, tmp_path):
    header = FIELDS.replace(" string", "").replace(" bigint", "").replace(", ", ",")
    texts = [("a.csv", header), ("a.csv", "SO1,1,2024-01-05,Ann,,Tent,1,10,1"), ("a.csv", "SO1,2,2024-01-05,Ann,,Tent,1,10,1,more"),
             ("b.csv", header.replace("Item", "item")), ("b.csv", "SO2,1,2024-01-05,Ann,,Tent,1,10,1")]
    lines = [(i, path, i + 1 if path == "a.csv" else i - 2, text) for i, (path, text) in enumerate(texts)]
    spark.createDataFrame(lines, "line_id long, file_path string, line_no long, text string").write.parquet(str(tmp_path / "csv_lines.parquet"))
    found = jobs.csv_scan(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(found) == [("a.csv", 2, "SO1", "1", "2024-01-05", "Ann", None, "Tent", "1", "10", "1")]
    kept = aside(spark, tmp_path / "out")
    assert rows(kept["rejected_files"]) == [("b.csv", ["Item"], False)] and rows(kept["rejected_rows"]) == [("a.csv", 3, 10, 9)]


@pytest.mark.parametrize("job, name", [("merge_line_changes", "unknown_changes"), ("rejected_lines", "rejected_lines")])
def test_jobs_write_what_they_set_aside(spark, data_root, tmp_path, job, name):
    getattr(jobs, job)(spark, os.path.join(data_root, "odd"), str(tmp_path))
    assert aside(spark, tmp_path)[name].count() > 0


def test_amounts_are_judged_on_lines_cleaned_once(spark, tmp_path, monkeypatch):
    seen, judge = [], S.A.judge_amounts
    monkeypatch.setattr(S.A, "judge_amounts", lambda clean: seen.append(clean.inputFiles()) or judge(clean))
    S.publish_plausible(spark, clean_lines(raw(spark)), str(tmp_path))
    assert seen[0]  # a stored table, not the cleaning plan
