import datetime as dt
import hashlib

from vigil.operators.dimensions import build_dim_api, build_dim_date


def test_dim_api_resolution(spark):
    # Made-up registry: duplicates, missing fields, unknown names, no name.
    config = spark.createDataFrame(
        [
            (1, "GitHub", None, None, "name"),
            (2, "Mirror", "https://mirror.example/ping", "", "dict"),
            (3, "Mirror", "https://mirror2.example/ping", None, "dict"),
            (4, None, "https://unnamed.example", "Other", "dict"),
            (5, "", None, None, "name"),
            (6, "NoUrl", None, "Search", "dict"),
            (7, "SpaceX", "https://given.example", "Given", "dict"),
        ],
        "position int, api_name string, api_url string, api_category string, item_kind string",
    )
    catalog = spark.createDataFrame(
        [("GitHub", "https://api.github.com", "VCS"), ("SpaceX", "https://api.spacexdata.com", "Aerospace")],
        "api_name string, api_url string, api_category string",
    )
    got = {r["api_name"]: tuple(r) for r in build_dim_api(config, catalog).collect()}
    assert set(got) == {"GitHub", "Mirror", "NoUrl", "SpaceX"}
    assert got["GitHub"] == (hashlib.md5(b"GitHub").hexdigest(), "GitHub", "https://api.github.com", "VCS")
    assert got["Mirror"][2:] == ("https://mirror2.example/ping", "Other")
    assert got["NoUrl"][2:] == ("https://api.nourl.com", "Search")
    assert got["SpaceX"][2:] == ("https://api.spacexdata.com", "Aerospace")


def test_dim_api_keeps_empty_category_and_hashes_utf8(spark):
    config = spark.createDataFrame([(1, "CaféGeo", None, "", "dict")], "position int, api_name string, api_url string, api_category string, item_kind string")
    catalog = spark.createDataFrame([], "api_name string, api_url string, api_category string")
    r = build_dim_api(config, catalog).first()
    assert r["api_category"] == "" and r["api_url"] == "https://api.cafégeo.com"
    assert r["api_key"] == hashlib.md5("CaféGeo".encode("utf-8")).hexdigest()


def test_dim_date_window(spark):
    days = build_dim_date(spark, "2026-05-01T00:00:00Z").orderBy("date_key").collect()
    assert len(days) == 150
    assert tuple(days[0]) == (20260101, dt.date(2026, 1, 1), 1, 1, 2026)
    assert tuple(days[-1]) == (20260530, dt.date(2026, 5, 30), 5, 2, 2026)
