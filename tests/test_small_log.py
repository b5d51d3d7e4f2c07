"""A nineteen-row web log with hand-computed answers for every stage.

The rows are made up for this test: each one pins a single rule (a repeated
purchase, a purchase before the cart, broken JSON, an empty category, a NULL
key, a wrong-case event type, ...).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators import affinity, baskets, carts, catalog, cleaning
from basketflow.sources.inputs import SchemaMismatch, read_raw_csv

CSV = r'''timestamp,session_id,user_id,event_type,product_id,price,referrer,user_metadata,product_metadata
2024-01-01 10:00:00,S1,U1,view,ITEM_1,10.5,search,"{""device"":""mobile"",""tier"":""gold"",""loc"":""NL""}","{""category"":""Home"",""stock"":55}"
2024-01-01 10:01:00,S1,U1,cart,ITEM_1,10.5,,,"{""category"":""Home"",""brand"":""Acme""}"
2024-01-01 10:02:00,S1,U1,purchase,ITEM_1,10.5,,,"{""category"":""Home"",""brand"":""Acme""}"
2024-01-01 10:02:00,S1,U1,purchase,ITEM_1,10.5,,,"{""category"":""Home"",""brand"":""Acme""}"
2024-01-01 10:04:00,S1,U1,purchase,ITEM_10,8,,,"{""category"":""Books"",""brand"":""Page"",""stock"":""7""}"
2024-01-01 10:05:00,S1,U1,cart,ITEM_10,8,,,"{""category"":""Books"",""brand"":""Page""}"
2024-01-01 10:06:00,S1,U1,cart,ITEM_2,4,,,"{""category"":""Toys""}"
2024-01-01 10:07:00,S1,U2,purchase,ITEM_2,4,,,"{""category"":""Toys""}"
2024-01-01 11:00:00,S2,U1,cart,ITEM_3,99,,,"{""category"":""Electronics"",""brand"":""Volt""}"
2024-01-01 12:00:00,S3,U2,cart,ITEM_10,8,,,"{""category"":""Home"",""brand"":""Other""}"
2024-01-01 12:01:00,S3,U2,cart,ITEM_10,8,,,"{""category"":""Books"",""brand"":""Page""}"
2024-01-01 13:00:00,S4,U2,purchase,ITEM_10,8,,,"{""category"":""Books"",""brand"":""Page""}"
2024-01-01 13:01:00,S4,U2,purchase,ITEM_2,4,,{broken,{broken
not-a-time,S5,U3,cart,ITEM_4,n/a,,,"{""brand"":""Acme"",""stock"":5.7}"
2024-01-01 14:00:00,S6,U4,cart,ITEM_5,-1,,,"{""category"":""""}"
2024-01-01 15:00:00,,U1,view,ITEM_1,1,,,
2024-01-01 15:01:00,S7,,view,ITEM_1,1,,,
2024-01-01 15:02:00,S7,U1,VIEW,ITEM_1,1,,,
2024-01-01 15:03:00,S7,U1,view,,1,,,
'''


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "log.csv"
    path.write_text(CSV, encoding="utf-8")
    return read_raw_csv(spark, str(path))


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_logs(raw).cache()


def test_clean_rows_and_types(clean):
    counts = {r["event_type"]: r["count"] for r in clean.groupBy("event_type").count().collect()}
    assert counts == {"view": 1, "cart": 8, "purchase": 6}
    assert clean.schema == schemas.CLEAN_SCHEMA
    rows = clean.collect()
    s5 = [r for r in rows if r.session_id == "S5"][0]
    assert (s5.event_timestamp, s5.price, s5.stock) == (None, None, 5)
    assert [r.stock for r in rows if r.item_id == "ITEM_10" and r.event_type == "purchase" and r.session_id == "S1"] == [7]
    assert [r.price for r in rows if r.session_id == "S6"] == [-1.0]
    first = [r for r in rows if r.event_type == "view"][0]
    assert (first.device, first.user_tier, first.user_location, first.category, first.stock) == ("mobile", "gold", "NL", "Home", 55)
    assert first.event_timestamp == dt.datetime(2024, 1, 1, 10, 0, 0)


def test_rejects_complement_clean(raw, clean):
    rejects = cleaning.cleaning_rejects(raw).collect()
    assert sorted(r.reason for r in rejects) == ["bad_event_type", "missing_item", "missing_session", "missing_user"]
    assert clean.count() + len(rejects) == raw.count()


def test_pairs(clean):
    got = {(r.item_1, r.item_2): r.pair_count for r in baskets.item_pairs(clean).collect()}
    assert got == {("ITEM_10", "ITEM_2"): 2, ("ITEM_1", "ITEM_10"): 1, ("ITEM_1", "ITEM_2"): 1}


def test_pairs_survive_bucketed_split(clean):
    # A bucket size of one item forces every session to be split into buckets.
    got = {(r.item_1, r.item_2): r.pair_count for r in baskets.item_pairs(clean, bucket_items=1).collect()}
    assert got == {("ITEM_10", "ITEM_2"): 2, ("ITEM_1", "ITEM_10"): 1, ("ITEM_1", "ITEM_2"): 1}


def test_profiles(clean):
    got = {r.user_id: [(e.category, e.score) for e in r.top_categories] for r in affinity.user_profiles(clean).collect()}
    assert got == {
        "U1": [("Home", 14), ("Books", 8), ("Electronics", 3)],
        "U2": [("Books", 8), ("Toys", 5), ("Home", 3)],
        "U4": [("", 3)],
    }


def test_catalog(clean):
    got = {r.item_id: (r.category, r.brand) for r in catalog.product_catalog(clean).collect()}
    assert got == {
        "ITEM_1": ("Home", "Acme"),
        "ITEM_10": ("Books", "Page"),
        "ITEM_2": ("Toys", None),
        "ITEM_3": ("Electronics", "Volt"),
        "ITEM_5": ("", None),
    }


def test_campaigns(clean):
    profiles = affinity.user_profiles(clean)
    got = {
        (r.user_id, r.session_id, r.item_id): (r.category, r.campaign_type)
        for r in carts.assign_campaigns(carts.abandoned_carts(clean), profiles).collect()
    }
    assert got == {
        ("U1", "S1", "ITEM_2"): ("Toys", "Standard_Reminder"),
        ("U1", "S2", "ITEM_3"): ("Electronics", "High_Discount"),
        ("U2", "S3", "ITEM_10"): ("Home", "High_Discount"),
        ("U4", "S6", "ITEM_5"): ("", "Standard_Reminder"),
    }


def test_missing_profile_is_a_reminder(clean):
    profiles = affinity.user_profiles(clean).where(F.col("user_id") != "U1")
    got = {r.item_id: r.campaign_type for r in carts.assign_campaigns(carts.abandoned_carts(clean), profiles).collect()}
    assert got["ITEM_3"] == "Standard_Reminder"


def test_recommend_errors_and_labels(spark, clean):
    profiles = affinity.user_profiles(clean)
    cat = catalog.product_catalog(clean)
    # Requests made up for the test: a favourite, a non-favourite and three lookup errors.
    req = spark.createDataFrame(
        [(1, "U1", "ITEM_10"), (2, "U2", "ITEM_3"), (3, "nobody", "ITEM_1"), (4, "U1", "ITEM_404"), (5, None, None)],
        "request_id long, user_id string, item_id string",
    )
    got = {r.request_id: r for r in carts.recommend(req, profiles, cat).collect()}
    assert got[1].campaign_type == "High_Discount" and got[1].user_top_categories == ["Home", "Books", "Electronics"]
    assert got[2].campaign_type == "Standard_Reminder" and got[2].item_category == "Electronics"
    assert got[3].error == "User profile not found" and got[3].campaign_type is None
    assert got[4].error == "Product not found" and got[4].item_brand is None
    assert got[5].error == "User profile not found"


def test_csv_header_is_checked(spark, tmp_path):
    bad = tmp_path / "bad.csv"
    bad.write_text(CSV.replace("product_id", "product", 1), encoding="utf-8")
    with pytest.raises(SchemaMismatch):
        read_raw_csv(spark, str(bad))
