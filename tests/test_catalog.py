"""Catalog jobs: ingest counts, the feature-store key guard, copies."""

from __future__ import annotations

from basketry.plans import batch
from basketry.sources.tables import publish_table, read_table
from tests.oracle import data_dir, duck


def test_ingest_counts_rows_as_delivered(spark):
    base = data_dir("sf0.001")
    got = {r.table_name: r.row_count for r in batch.ingest_source_tables(spark, base).collect()}
    con = duck(base)
    for name, n in got.items():
        assert n == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
    types = dict(read_table(spark, "products").dtypes)
    assert types["aisle_id"] == "int" and types["department_id"] == "int"


def test_copies_equal_sources(spark):
    rows = batch.copy_feature_datasets(spark, data_dir("sf0.001")).collect()
    assert {r.dataset for r in rows} == {"user_features", "product_features", "up_features", "final_dataset"}
    assert all(r.source_rows == r.copied_rows > 0 for r in rows)


def test_csv_with_doubled_quotes_keeps_columns(spark, tmp_path):
    # Made-up catalogue export whose product name holds a comma and doubled quotes.
    path = tmp_path / "products.csv"
    path.write_text('product_id,product_name,aisle_id,department_id\n2,"Scissors 5"", Blunt",87,17\n3,Tea,4,3\n')
    from basketry.operators.cleaning import normalize_products
    from basketry.sources.tables import read_csv

    rows = normalize_products(read_csv(spark, str(path))).orderBy("product_id").collect()
    assert [(r.product_id, r.product_name, r.aisle_id, r.department_id) for r in rows] == [
        (2, 'Scissors 5", Blunt', 87, 17),
        (3, "Tea", 4, 3),
    ]


def test_value_counts(spark):
    from basketry.operators.explore import value_counts

    df = spark.createDataFrame([("prior",), ("prior",), ("train",), (None,)], "eval_set string")
    assert [tuple(r) for r in value_counts(df, "eval_set").collect()] == [("prior", 2), ("train", 1), (None, 1)]


def test_catalog_inventory_lists_sources_and_features(spark):
    from basketry.plans.pipeline import FeaturePipeline

    base = data_dir("sf0.001")
    got = {r.table_name: r.row_count for r in batch.catalog_inventory(spark, base).collect()}
    sources = ("shop_orders", "order_products_prior", "order_products_train", "products", "aisles", "departments")
    assert set(got) == set(sources) | {"user_features", "product_features", "up_features", "final_dataset"}
    con = duck(base)
    for name in sources:
        assert got[name] == con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
    pipe = FeaturePipeline.at(spark, base)
    assert got["user_features"] == pipe.user_features.count()
    assert got["final_dataset"] == got["up_features"] == pipe.candidates.count()


def test_replacing_a_table_keeps_open_results(spark):
    publish_table(spark.range(3), "replaced")
    before = read_table(spark, "replaced")
    publish_table(spark.range(5), "replaced")
    assert before.count() == 3
    assert read_table(spark, "replaced").count() == 5
