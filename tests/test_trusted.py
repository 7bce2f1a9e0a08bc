"""The trusted directory against its reference SQL, and the tables it stores."""

from __future__ import annotations

import pytest

from brewlake.plans import trusted as T
from brewlake.plans.entities import listing_entity_groups
from brewlake.plans.layers import closed_share_by_country
from brewlake.sources.tables import read_layer
from tests.conftest import assert_same_rows, duck_over, table_folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_directory_matches_reference_sql(spark, data_root, scale, tmp_path):
    folder = table_folder(data_root, scale)
    got = T.build_trusted_directory(spark, folder, str(tmp_path))
    duck = duck_over(folder)
    duck.register("listing_groups", listing_entity_groups(spark, folder).toPandas())
    assert_same_rows(got, duck.execute(T.TRUSTED_ROWS_SQL).df())
    report = read_layer(spark, T.trusted_tables(str(tmp_path))["closed_by_country"])
    assert_same_rows(report, closed_share_by_country(got).toPandas())
    assert spark.table("TRUSTED_DIRECTORY").count() == got.count()
    assert got.where("listings > 1").count() > 0


def test_one_row_for_two_listings_of_a_brewery(spark):
    from brewlake.schema import RAW_SCHEMA

    empty = {f.name: None for f in RAW_SCHEMA} | {"ingest_file_name": "f"}
    rows = [
        empty | {"id": "b", "name": "new name", "phone": "555-0100-7", "country": "usa"},
        empty | {"id": "a", "name": " ", "phone": "55501007", "city": "reno"},
        empty | {"id": "", "name": "no id"},
        empty,
    ]
    (got,) = T.trusted_directory(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert (got.BREWERY_ID, got.BREWERY_NAME, got.CITY_NAME, got.listings) == ("a", "New Name", "Reno", 2)
    assert (got.COUNTRY_NAME, got.latitude, got.location_basis) == ("Usa", None, None)
    assert T.trusted_directory(spark.createDataFrame([], RAW_SCHEMA)).count() == 0
