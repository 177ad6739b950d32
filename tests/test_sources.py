"""Reading and conforming raw extracts to their declared schemas."""

from __future__ import annotations

import pytest

from cartwheel.sources.extracts import SchemaMismatch, conform_schema


def test_conform_by_position_renames_and_casts(spark):
    # Made-up reason rows with source-style column names and string ids.
    df = spark.createDataFrame([("1", "Price", "Other", None)], "SalesReasonID string, Name string, ReasonType string, ModifiedDate timestamp_ntz")
    out = conform_schema(df, "salesreason")
    assert out.columns == ["salesreason_id", "name", "reasontype", "modifieddate"]
    assert out.schema["salesreason_id"].dataType.simpleString() == "bigint"
    assert out.collect()[0]["salesreason_id"] == 1


def test_conform_rejects_wrong_arity_and_bad_values(spark):
    with pytest.raises(SchemaMismatch):
        conform_schema(spark.createDataFrame([(1,)], "a long"), "salesreason")
    bad = spark.createDataFrame([("x", "n", "t", None)], "a string, b string, c string, d timestamp_ntz")
    with pytest.raises(Exception):
        conform_schema(bad, "salesreason").collect()
