"""Gate, publication, CSV export, CSV lines, approximate reports and streams.

Order lines below are made up for the tests.
"""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from orderstar.operators import cleaning as C
from orderstar.operators import quality as Q
from orderstar.operators import reports as R
from orderstar.plans import jobs
from orderstar.plans import sales as S
from orderstar.session import stored
from orderstar.sources import csv_text as T
from orderstar.sources import warehouse as W
from orderstar.streaming import incremental as ST

RAW_SCHEMA = ("_seq bigint, run_id bigint, SalesOrderNumber string, SalesOrderLineNumber bigint, "
              "OrderDate string, CustomerName string, EmailAddress string, Item string, "
              "Quantity string, UnitPrice string, TaxAmount string")


def lines(spark, n=12, tax="0.50", first_son="SO1"):
    rows = []
    for i in range(1, n + 1):
        rows.append((i, 1 + i % 3, first_son if i == 1 else f"SO{i}", 1, f"2024-0{1 + i % 3}-1{i % 9}",
                     f"Customer {i % 4}", f"c{i % 4}@example.test", f"Item {i % 5}, M", "2", "10.25", tax))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def fresh_dir():
    return tempfile.mkdtemp(prefix="orderstar-test-")


def test_gate_passes_and_publishes_all_tables(spark):
    root = fresh_dir()
    result = S.run_job(spark, lines(spark), root, min_row_count=12, max_null_fraction=0.0)
    assert [r["passed"] for r in result.gate] == [True] * 6
    published = W.read_published(spark, root, S.STAR_TABLES)
    assert {n: df.count() for n, df in published.items()} == {
        "dim_customer": 4, "dim_product": 5, "dim_date": len({(1 + i % 3, i % 9) for i in range(1, 13)}),
        "fact_sales": 12}
    version = W.version_path(root, W.current_version(spark, root))
    monthly = spark.read.option("header", True).csv(f"{version}/reports/monthly_revenue.csv").collect()
    assert [(r["year"], r["month"]) for r in monthly] == [("2024", "1"), ("2024", "2"), ("2024", "3")]
    assert sum(float(r["revenue"]) for r in monthly) == pytest.approx(12 * 21.0)


def test_failed_gate_names_first_check_and_keeps_old_version(spark):
    root = fresh_dir()
    good = S.run_job(spark, lines(spark), root, min_row_count=1)
    with pytest.raises(Q.DataQualityError) as err:
        S.run_job(spark, lines(spark, tax="NA"), root, min_row_count=1)
    assert err.value.check_name == "null_fraction"
    assert W.committed_versions(spark, root) == [good.version.rsplit("/", 1)[1]]
    with pytest.raises(Q.DataQualityError) as err:
        S.run_job(spark, lines(spark, tax="NA"), root, min_row_count=100)
    assert err.value.check_name == "min_rows"


def test_min_rows_boundary_and_empty_fact(spark):
    fact = S.build_star(lines(spark, n=5)).fact_sales
    assert Q.check_min_rows(fact, 5).first()["passed"] is True
    assert Q.check_min_rows(fact, 6).first()["passed"] is False
    empty = fact.limit(0)
    row = Q.check_null_fraction(empty, 0.0).first()
    assert row["worst"] is None and row["passed"] is True


def test_orphans_against_dimensions_of_another_run(spark):
    star = S.build_star(lines(spark, n=12))
    other = S.build_star(lines(spark, n=6))
    orphans = Q.orphan_rows(star.fact_sales, other.dims()).collect()
    counts = {r["fk"]: r["orphans"] for r in Q.check_foreign_keys(star.fact_sales, other.dims()).collect()}
    assert sum(counts.values()) == len(orphans) > 0


def test_uncommitted_version_is_invisible(spark):
    root = fresh_dir()
    star = S.build_star(lines(spark))
    W.write_table(star.dim_customer, f"{W.version_path(root, W.new_version_name())}/dim_customer")
    assert W.current_version(spark, root) is None
    W.publish(spark, star.tables(), root)
    assert len(W.committed_versions(spark, root)) == 1


def test_csv_export_plain_numbers_and_replace(spark):
    root = fresh_dir()
    df = spark.createDataFrame([(2, "b,\"q\"", 12345678.9, 3.0), (1, None, 0.1, 0.5)],
                               "k int, name string, revenue double, units double")
    for rows in (df.limit(1), df):  # readers see the last one
        W.publish(spark, {}, root, {"report": lambda v: W.export_csv(
            rows, f"{v}/report.csv", ["k"], money=["revenue"], numbers={"units": 6})})
    path = os.path.join(W.version_path(root, W.current_version(spark, root)), "report.csv")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0])).read().splitlines()
    assert text == ["k,name,revenue,units", "1,,0.1,0.5", '2,"b,""q""",12345678.9,3']


def test_csv_lines_bind_by_header_and_reject_long_rows(spark):
    rows = [  # made-up landed files
        (1, "f1.csv", 1, "Item,SalesOrderNumber,SalesOrderLineNumber,OrderDate,CustomerName,EmailAddress,"
                         "Quantity,UnitPrice,TaxAmount"),
        (2, "f1.csv", 2, '"Cap, ""red""",SO1,1,2024-01-02,Ann,a@example.test,1,2.50,0.2'),
        (3, "f1.csv", 3, ""),
        (4, "f1.csv", 4, "Vest,SO1,2,2024-01-02,Ann,a@example.test,1,2.50"),
        (5, "f1.csv", 5, "Vest,SO1,3,2024-01-02,Ann,a@example.test,1,2.50,0.2,extra"),
        (6, "f2.csv", 1, "SalesOrderNumber,item"),
        (7, "f2.csv", 2, "SO9,Cap"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no bigint, text string")
    check = {r["file_path"]: (r["missing"], r["ok"]) for r in T.require_columns(df).collect()}
    assert check["f1.csv"] == ([], True)
    assert check["f2.csv"][1] is False and "Item" in check["f2.csv"][0]
    scanned = T.csv_scan(df).orderBy("line_no").collect()
    assert [(r["line_no"], r["Item"], r["TaxAmount"]) for r in scanned] == [(2, 'Cap, "red"', "0.2"), (4, "Vest", None)]
    assert [r["line_no"] for r in T.rejected_rows(df).collect()] == [5]


def test_change_stream_restarts_and_holds_nothing_between_batches(spark):
    base, columns = fresh_dir(), ("change_id bigint, changed_at timestamp_ntz, op string, SalesOrderNumber string, SalesOrderLineNumber bigint, "
                                  "OrderDate string, CustomerName string, EmailAddress string, Item string, Quantity string, UnitPrice string, TaxAmount string")
    deliveries = [[(1, "05-02", "upsert", "SO2", "3"), (2, "05-02", "delete", "SO3", "1"), (3, "05-01", "rename", "SO1", "1")],
                  [(4, "05-01", "delete", "SO2", "1"), (5, "05-03", " UPSERT", "SO3", "5"), (2, "05-02", "delete", "SO3", "1")]]
    for n, changes in enumerate(deliveries):
        rows = [(i, datetime.datetime.fromisoformat(f"2024-{day}"), op, order, 1, "2024-02-12", "Zed", None, "Hat", quantity, "1", "0")
                for i, day, op, order, quantity in changes]
        spark.createDataFrame(rows, columns).write.parquet(f"{base}/landing/{n}")
        stream = spark.readStream.schema(columns).parquet(f"{base}/landing/*")
        for query in ST.start_change_merge(stream, f"{base}/out", f"{base}/checkpoint"):
            query.awaitTermination()
    merged = ST.merged_view(spark, C.clean_lines(lines(spark, n=3)), f"{base}/out").collect()
    assert {r["SalesOrderNumber"]: (r["origin"], r["LineTotal"]) for r in merged} == {"SO1": ("base", 21.0), "SO2": ("change", 3.0), "SO3": ("change", 5.0)}
    assert [r["change_id"] for r in spark.read.parquet(*ST.committed_batches(spark, f"{base}/out/quarantine")).collect()] == [3]
    assert not [folder for folder, _, _ in os.walk(f"{base}/checkpoint") if os.path.basename(folder) == "state"]


def test_approximate_reports_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    clean = jobs.clean_lines(spark, tables).persist()
    n = clean.count()
    exact = {r["Item"]: r["c"] for r in clean.groupBy("Item").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = {r["Item"]: r["est_lines"] for r in R.approx_top_items(clean).collect()}
    assert {i for i, c in exact.items() if c >= 0.01 * n} <= set(top)
    assert all(exact[i] >= 0.009 * n and abs(top[i] - exact[i]) <= 0.001 * n for i in top)
    approx = {(r["year"], r["month"]): r["customers"] for r in R.approx_distinct_customers(clean).collect()}
    exact_c = {(r["y"], r["m"]): r["c"] for r in clean.groupBy(F.year("OrderDate").alias("y"), F.month("OrderDate").alias("m"))
               .agg(F.count_distinct(F.struct("CustomerName", "EmailAddress")).alias("c")).collect()}
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact_c.items())
    values = sorted(r[0] for r in clean.select("LineTotal").where("LineTotal IS NOT NULL").collect())
    for r in R.approx_line_total_quantiles(clean).collect():
        lo = max(0, int((r["p"] - 0.01) * len(values)) - 1)
        hi = min(len(values) - 1, int((r["p"] + 0.01) * len(values)) + 1)
        assert values[lo] <= r["value"] <= values[hi]


@pytest.mark.parametrize("batches", [1, 7, 8, 9, 17])
def test_landed_batches_are_merged_without_losing_rows(spark, batches):
    root = fresh_dir()

    def lowest(df):
        return df.groupBy("k").agg(F.min("v").alias("v"))
    for i in range(batches):
        for _ in range(1 + (i == 7)):  # a batch that is written again after a stop
            ST.land_batch(spark.createDataFrame([(0, 100 - i), (i, i)], "k int, v int").coalesce(1), root, i, lowest)
    found = dict(map(tuple, ST.landed(spark, root, lowest).collect()))
    assert found == {**{i: i for i in range(batches)}, 0: 0}
    assert ST.landed(spark, root + "/none", lowest) is None


def test_csv_fields_empty_first_long_and_missing_columns(spark):
    header = ("SalesOrderNumber,SalesOrderLineNumber,OrderDate,CustomerName,EmailAddress,Item,Quantity,UnitPrice,"
              "TaxAmount")
    long = "x, " * 40_000
    rows = [  # made-up landed files
        (1, "f1.csv", 1, header),
        (2, "f1.csv", 2, ",2,2021-07-09,Vik Hasel,v@example.test,Cap,1,2.50,0.2"),
        (3, "f1.csv", 3, f'SO1,1,2021-07-09,Vik Hasel,,"{long}",1,2.50,0.2'),
        (4, "f1.csv", 4, ",,,,,,,,,"),
        (5, "f2.csv", 1, "SalesOrderNumber"),
        (6, "f2.csv", 2, "SO9"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no bigint, text string")
    got = [tuple(r)[1:] for r in T.csv_scan(df).orderBy("line_no").collect()]
    assert got == [(2, None, "2", "2021-07-09", "Vik Hasel", "v@example.test", "Cap", "1", "2.50", "0.2"),
                   (3, "SO1", "1", "2021-07-09", "Vik Hasel", None, long, "1", "2.50", "0.2")]
    assert [r["line_no"] for r in T.rejected_rows(df).collect()] == [4]
    parsed = {r["file_path"]: r["Item"] for r in T.parse_lines(df).where("line_no = 2").collect()}
    assert parsed == {"f1.csv": "Cap", "f2.csv": None}


def test_csv_copies_of_a_line_are_found_however_its_number_is_written(spark):
    numbers = ["1", " 1", "01", "1.0", "2", "2.5", "x"]
    df = spark.createDataFrame([("f.csv", i, "SO1", n) for i, n in enumerate(numbers, 1)],
                               "file_path string, line_no bigint, SalesOrderNumber string, SalesOrderLineNumber string")
    typed = T.with_input_order(df)
    assert [r[0] for r in typed.orderBy("_seq").select("SalesOrderLineNumber").collect()] == [1, 1, 1, 1, 2, None, None]
    assert C.dedup_first(typed).count() == 3


def test_a_filter_on_any_key_skips_row_groups_of_the_fact(spark):
    import pyarrow.parquet as pq
    n = 40_000
    fact = spark.range(n).select(*[(F.pmod(F.xxhash64("id", F.lit(k)), F.lit(500)) + 1).alias(k)
                                   for k in ("date_key", "customer_key", "product_key")])
    path = f"{fresh_dir()}/fact"
    W.write_clustered(fact, path, rows_per_group=1_000)
    files = [pq.ParquetFile(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet")]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.metadata.num_row_groups)]
    assert len(groups) >= 30 and sum(g.num_rows for g in groups) == n
    for column in range(3):
        stats = [g.column(column).statistics for g in groups]
        assert sum(s.min <= 123 <= s.max for s in stats) < 0.6 * len(groups)


def test_reports_store_only_what_they_use_and_remove_it(spark, data_root, monkeypatch):
    written = []

    def noted(df):
        table = stored(df)
        written.append((df.columns, table.inputFiles()[0].removeprefix("file:").lstrip("/")))
        return table

    monkeypatch.setattr(S, "stored", noted)
    monthly = jobs.monthly_revenue(spark, f"{data_root}/sf0.001")
    assert [columns for columns, _ in written] == [["OrderDate", "LineTotal"]]
    assert not os.path.exists(os.path.dirname("/" + written[0][1]))
    months = [(r["year"], r["month"]) for r in monthly.collect()]
    assert months and months == sorted(months)


def test_no_single_task_sums_up_a_whole_batch(spark, monkeypatch):
    plans, write = [], ST._write_batch

    def noted(df, root, batch_id):
        plans.append(df._jdf.queryExecution().toString())
        write(df, root, batch_id)

    monkeypatch.setattr(ST, "_write_batch", noted)
    base = fresh_dir()
    lines(spark).write.parquet(f"{base}/landing")
    stream = spark.readStream.schema(lines(spark).schema).parquet(f"{base}/landing")
    ST.start_monthly_revenue(stream, f"{base}/out", f"{base}/ckpt").awaitTermination()
    assert plans and not any("Coalesce 1" in plan for plan in plans)


def test_gate_counts_orphans_by_key_without_joining_fact_rows(spark):
    fact = spark.createDataFrame([("SO1", 1, 1, 1, 9), ("SO1", 2, 1, None, 9), ("SO2", 1, 2, 1, 1)],
                                 "SalesOrderNumber string, SalesOrderLineNumber bigint, date_key bigint, customer_key bigint, product_key bigint"
                                 ).selectExpr("*", "1D AS Quantity", "1D AS UnitPrice", "0D AS TaxAmount", "1D AS LineTotal")
    dims = {name: spark.createDataFrame([(1,)], f"{key} bigint") for key, name in Q.DIMENSION_OF.items()}
    gate = Q.quality_gate(fact, dims, min_row_count=3)
    assert {r["subject"]: r["observed"] for r in gate.collect()[3:]} == {"customer_key": 1.0, "product_key": 2.0, "date_key": 1.0}
    assert "LeftOuter" not in gate._jdf.queryExecution().optimizedPlan().toString()


def test_lookups_carry_no_totals_and_stored_lines_are_compact(spark):
    star = S.build_star(lines(spark))
    below = star.fact_sales._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)[1]
    assert "LineTotal" not in "".join(line for line in below.splitlines() if "Relation" not in line)
    assert [r["LineTotal"] for r in star.fact_sales.collect()] == [21.0] * 12
    assert star.clean.inputFiles() and all(f.endswith(".zstd.parquet") for f in star.clean.inputFiles())
