"""Customer groups, baskets and stated date formats on rows made up for the tests."""

from datetime import datetime

from orderstar.functions import expressions as X
from orderstar.operators import matching as M


def test_customers_are_linked_through_others(spark):
    rows = [(1, "Ann Lee", "ann@x.org"), (2, " ANN LEE ", None), (3, "Bo", "Ann@X.org\t"), (4, "Cy", "bo@x.org"),
            (5, "bo", "BO@x.org"), (6, "Di", None), (7, "Ed", None), (8, " ", "  "), (9, "\t", " "), (10, "ann  lee", "other@x.org")]
    rows += [(100 + i, f"Chain {i // 2}", f"{(i + 1) // 2}@chain.org") for i in range(60)]
    found = {r["customer_key"]: (r["group_key"], r["members"]) for r in M.customer_match_groups(
        spark.createDataFrame(rows, "customer_key long, CustomerName string, EmailAddress string")).collect()}
    assert {k: found[k] for k in range(1, 11)} == {**dict.fromkeys(range(1, 6), (1, 5)), **{k: (k, 1) for k in range(6, 11)}}
    assert {found[100 + i] for i in range(60)} == {(100, 60)}


def test_products_are_paired_once_per_order(spark):
    lines = [("1", 1, 2.0), ("1", 2, 1.0), ("1", 3, 1.0), ("1", 4, -1.0), ("2", 1, 1.0), ("2", 4, 1.0), ("3", 4, 1.0), (None, 1, 1.0), (None, 4, 1.0)]
    fact = spark.createDataFrame(lines, "SalesOrderNumber string, product_key long, Quantity double")
    names = spark.createDataFrame([(1, "Tent"), (2, "Tent"), (3, "tent"), (4, "Äxe")], "product_key long, product_name string")
    found = {tuple(r) for r in M.products_bought_together(fact, names).collect()}
    assert found == {("Tent", "tent", 1, 1 * 3 / (2 * 1)), ("Tent", "Äxe", 1, 1 * 3 / (2 * 2))}


def test_an_order_with_thousands_of_products_is_shared_out(spark):
    n = 2_500
    fact = spark.range(n).selectExpr("'1' AS SalesOrderNumber", "id AS product_key", "1D AS Quantity")
    names = spark.range(n).selectExpr("id AS product_key", "concat('p', id) AS product_name")
    pairs = M.products_bought_together(fact, names)
    assert pairs.count() == n * (n - 1) // 2
    assert pairs.where("orders <> 1 or lift <> 1").isEmpty()


def test_dates_are_read_by_the_stated_format_alone(spark):
    texts = ["03/04/2024", "31/12/2024", "31/02/2024", "12/31/2024", "3/4/2024", " 03/04/2024", "03/04/2024 ", "2024-04-03",
             "03/04/24", "29/02/2024", "29/02/2023", "03/04/2024 10:00:00", "N/A", "", None, "03/04/12024", "00/01/2024"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = dict(rows.select("i", X.coerce_timestamp("t", "dd/MM/yyyy")).collect())
    assert {texts[i]: v for i, v in found.items() if v} == {
        "03/04/2024": datetime(2024, 4, 3), "31/12/2024": datetime(2024, 12, 31), "29/02/2024": datetime(2024, 2, 29)}
