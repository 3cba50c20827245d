"""The report of a silver load and filled prompts, on rows made up for the test."""

from tierwell.operators.conversation import prompt_column
from tierwell.plans import silver
from tierwell.session import run_folder
from tierwell.sources.tables import Warehouse


def test_failed_dimension_skips_its_facts_only(spark):
    trade = spark.createDataFrame([(1, "a", "x", 1, 1), (2, "b", None, 2, 1)], "id long, shop string, owner string, date_inserted int, batch_no int")
    mapping = spark.createDataFrame([
        ("raw_trade", "fct_trade", "id", "TRUE", None), ("raw_trade", "fct_trade", "shop", "FALSE", None),
        ("raw_trade", "dim_shop", "shop", "TRUE", None), ("raw_trade", "dim_shop", "owner", "FALSE", "no_such_function()"),
        ("bronze.raw_trade", "dim_owner", "owner", "TRUE", None), ("raw_trade", "dim_owner", "phone", "FALSE", None),
        ("raw_trade", "fct_entry", "id", "TRUE", None), ("raw_trade", "fct_entry", "owner", "FALSE", None),
        ("raw_gone", "dim_gone", "id", "TRUE", None)],
        "source_table string, target_table string, column_name string, is_primary_key string, transformation string")
    wh = Warehouse(spark, run_folder(spark, "report_test"))
    report = silver.bronze_to_silver({"raw_trade": silver.Parent("raw_trade", trade, ["id"])}, mapping, wh)
    assert {tuple(r) for r in report.collect()} == {
        ("dim_shop", "raw_trade", "dimension", "failed", None, None), ("dim_owner", "raw_trade", "dimension", "loaded", 1, "phone"),
        ("dim_gone", "raw_gone", "dimension", "failed", None, None), ("fct_trade", "raw_trade", "fact", "skipped", None, None),
        ("fct_entry", "raw_trade", "fact", "loaded", 2, None)}
    assert wh.tables("silver") == ["dim_owner", "fct_entry"]
    assert {(r.id, r.dim_owner_id) for r in wh.read("silver", "fct_entry").collect()} == {(1, "x"), (2, None)}


def test_prompts_keep_braces_of_values(spark):
    rows = spark.createDataFrame([(1, "{b} and {", "x"), (2, None, "x"), (3, "", "}")], "i int, a string, b string")
    found = {r.i: r.prompt for r in prompt_column(rows, "A: {first}; {second}{first}!", {"first": "a", "second": rows.b}).collect()}
    assert found == {1: "A: {b} and {; x{b} and {!", 2: None, 3: "A: ; }!"}
