import pytest
from harrow.sources.predictions import write_predictions


def test_write_predictions(spark, scratch):
    df = spark.createDataFrame([(1, 0.5), (2, 1.5)], "id long, prediction double")
    write_predictions(df, scratch + "/csv", "id", "csv")
    back = spark.read.option("header", True).schema("id long, prediction double").csv(scratch + "/csv")
    assert back.exceptAll(df).count() == 0
    write_predictions(df, scratch + "/json", None, "json")
    assert spark.read.json(scratch + "/json").columns == ["prediction"]
