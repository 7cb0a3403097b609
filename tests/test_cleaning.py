"""Cleaning, typing and modelling rules on small hand-built order lines.

All names, emails and items below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.functions import expressions as X
from orderstar.operators import cleaning as C
from orderstar.operators import dimensions as D
from orderstar.operators.keys import assign_keys, running_aggregate

RAW_SCHEMA = ("_seq bigint, run_id bigint, SalesOrderNumber string, SalesOrderLineNumber bigint, "
              "OrderDate string, CustomerName string, EmailAddress string, Item string, "
              "Quantity string, UnitPrice string, TaxAmount string")


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_numbers_parse_only_plain_decimals(spark):
    values = ["1", " 3 ", "-1", "0.5", ".5", "1e1", "2.", "inf", "NaN", "1d", "0x1p3", "1,299.00",
              "$12.50", "12.5.0", "many", "", "NA", None, "1e999", " 7\t"]
    got = one_col(spark, values, X.coerce_number)
    assert got == [1.0, 3.0, -1.0, 0.5, 0.5, 10.0, 2.0, None, None, None, None, None,
                   None, None, None, None, None, None, None, 7.0]


def test_dates_accept_iso_only(spark):
    values = ["2024-03-01", "2024-03-01 10:11:12", "2024-03-01T10:11:12", "31/12/2024", "2024-02-30",
              "2024-13-01", "0000-01-01", "bad-date", "NULL", None, "2024-3-1"]
    got = one_col(spark, values, X.coerce_timestamp)
    assert got == [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 10, 11, 12),
                   dt.datetime(2024, 3, 1, 10, 11, 12), None, None, None, None, None, None, None, None]


def test_line_total_rounds_half_to_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(1.0, 0.125, 0.0), (1.0, 1.015, 0.0), (1.0, 0.545, 0.0), (2.0, 3.0, None)],
                               "q double, p double, t double")
    got = [r[0] for r in df.select(X.line_total("q", "p", "t")).collect()]
    assert got == [0.12, 1.01, 0.55, None]


def test_split_and_strip(spark):
    items = ["A, B, L", "Vest Sand,", "Vest Caldera", " Cap\t, M "]
    heads = one_col(spark, items, lambda c: X.strip_whitespace(X.split_last_head(c)))
    tails = one_col(spark, items, lambda c: X.strip_whitespace(X.split_last_tail(c)))
    assert heads == ["A, B", "Vest Sand", "Vest Caldera", "Cap"]
    assert tails == ["L", "", None, "M"]
    assert one_col(spark, ["A, B, L"], X.split_last_tail) == [" L"]


def test_weekday_and_month_label(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 23, 59),)], "d timestamp_ntz")
    row = df.select(X.weekday_name("d"), X.month_label(F.year("d"), F.month("d"))).first()
    assert tuple(row) == ("Monday", "2024-03")


def test_dedup_runs_before_the_null_filter(spark):
    rows = [
        (1, 1, "SO1", 1, "bad-date", "Ann Example", "ann@example.test", "Cap, M", "1", "5.00", "0.40"),
        (2, 2, "SO1", 1, "2024-01-02", "Ann Example", "ann@example.test", "Cap, M", "1", "5.00", "0.40"),
        (3, 1, "SO1", 2, "2024-01-02", "Ann Example", None, "Cap, M", "2", "5.00", "NA"),
        (4, 1, None, None, "2024-01-03", "Bo Example", "bo@example.test", "Vest", "-1", "9.99", "0"),
        (5, 2, "NA", None, "2024-01-04", "Bo Example", "bo@example.test", "Vest", "1", "9.99", "0"),
    ]
    clean = C.clean_lines(raw(spark, rows)).orderBy("_seq").collect()
    # _seq 1 wins key (SO1, 1) but has no date, so the valid copy 2 is lost with it;
    # 'NA' is a null order number, so _seq 5 repeats key (null, null) and goes.
    assert [r["_seq"] for r in clean] == [3, 4]
    assert clean[0]["TaxAmount"] is None and clean[0]["LineTotal"] is None
    assert clean[1]["Quantity"] == -1.0
    audit = C.cleaning_audit(raw(spark, rows)).first()
    assert tuple(audit) == (5, 2, 1, 3, 2)
    rejected = {r["_seq"]: (r["reason"], r["missing"]) for r in C.rejected_lines(raw(spark, rows)).collect()}
    assert rejected == {1: ("incomplete", ["OrderDate"]), 2: ("duplicate", []), 5: ("duplicate", [])}


def test_require_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([(1,)], "foo int")
    with pytest.raises(C.SchemaError) as err:
        C.clean_lines(df)
    assert err.value.missing == ["_seq", *C.BUSINESS_COLUMNS]


def test_null_email_resolves_to_its_own_customer(spark):
    rows = [
        (1, 1, "SO1", 1, "2024-01-02", "Ann Example", None, "Cap, M", "1", "5", "0"),
        (2, 1, "SO1", 2, "2024-01-02", "Ann Example", "ann@example.test", "Cap, L", "1", "5", "0"),
        (3, 1, "SO2", 1, "2024-01-03", "Ann Example", None, "Cap, M", "1", "5", "0"),
        (4, 1, "SO3", 1, "2024-01-01", "ann example", None, "Cap", "1", "5", "0"),
    ]
    clean = C.clean_lines(raw(spark, rows)).persist()
    dc = D.build_dim_customer(clean)
    assert sorted(tuple(r) for r in dc.collect()) == [
        (1, "Ann Example", None), (2, "Ann Example", "ann@example.test"), (3, "ann example", None)]
    dp = D.build_dim_product(clean).orderBy("product_key").collect()
    assert [(r["Item"], r["product_name"], r["size"]) for r in dp] == [
        ("Cap, M", "Cap", "M"), ("Cap, L", "Cap", "L"), ("Cap", "Cap", None)]
    dd = D.build_dim_date(clean).orderBy("date_key").collect()
    assert [r["OrderDate"].day for r in dd] == [1, 2, 3]
    fact = D.build_fact_sales(clean, dc, D.build_dim_product(clean), D.build_dim_date(clean))
    keys = {(r["SalesOrderNumber"], r["SalesOrderLineNumber"]): (r["customer_key"], r["product_key"], r["date_key"])
            for r in fact.collect()}
    assert keys == {("SO1", 1): (1, 1, 2), ("SO1", 2): (2, 2, 2), ("SO2", 1): (1, 1, 3), ("SO3", 1): (3, 3, 1)}


@pytest.fixture(params=[1, 7, 40])
def partitions(spark, request):
    """Different numbers of shuffle partitions, none merged at run time."""
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", old)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_keys_do_not_depend_on_partitions(spark, partitions):
    n = 1000
    df = spark.range(n).select((F.col("id") * 7919 % 100_003).alias("v"), (F.col("id") % 5).alias("g"))
    df = df.repartition(13)
    keyed = assign_keys(df, ["g", "v"], "k").collect()
    expected = sorted((r["g"], r["v"]) for r in keyed)
    got = sorted(keyed, key=lambda r: r["k"])
    assert [r["k"] for r in got] == list(range(1, n + 1))
    assert [(r["g"], r["v"]) for r in got] == expected


def test_timestamp_keys_in_many_partitions(spark, partitions):
    base = dt.datetime(2020, 1, 1)
    rows = [(base + dt.timedelta(hours=7 * i),) for i in range(300)]
    df = spark.createDataFrame(rows, "OrderDate timestamp_ntz").repartition(5)
    keyed = assign_keys(df, "OrderDate", "k").orderBy("k").collect()
    assert [r["OrderDate"] for r in keyed] == sorted(r[0] for r in rows)
    assert [r["k"] for r in keyed] == list(range(1, 301))


def test_running_sums_and_maxima_over_many_partitions(spark, partitions):
    values = [None, 3, 1, None, 4, 1, 5, 9, 2, 6] * 7
    df = spark.createDataFrame(list(enumerate(values)), "i int, v bigint").repartition(3)
    sums = [r["v_running"] for r in running_aggregate(df, "i", ["v"]).orderBy("i").collect()]
    tops = [r["v_running"] for r in running_aggregate(df, "i", ["v"], "max").orderBy("i").collect()]
    seen = [[v for v in values[:i + 1] if v is not None] for i in range(len(values))]
    assert sums == [sum(s) if s else None for s in seen]
    assert tops == [max(s) if s else None for s in seen]


def test_the_fate_of_lines_is_found_without_moving_their_text(spark):
    rows = [(i, 1, "SO1", 1, "2024-01-02", "Ann Example", None, "Cap, M", "1", "5", "0") for i in (2, 1, 3)]
    fate = C.classify_lines(raw(spark, rows))
    assert fate.columns == ["_seq", "missing", "fate"]
    assert {r["_seq"]: r["fate"] for r in fate.collect()} == {1: "kept", 2: "duplicate", 3: "duplicate"}
