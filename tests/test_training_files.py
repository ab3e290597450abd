import math

import pytest
from pyspark.sql import types as T

from harrow.sources.tfrecord import list_record_files, write_tfrecords
from harrow.sources.training_files import read_training_files, save_schema

SCHEMA = T.StructType().add("id", "long").add("name", "string").add("x", "double").add("n", "long").add("y", "double")


def test_csv_options_and_prediction(spark, scratch):
    save_schema(spark, SCHEMA, f"{scratch}/schema")
    for number, line in enumerate(['"";?;9007199254740993;"a;""b\n";NaN', '0.1;"";-1;?;2.5']):
        with open(f"{scratch}/part-{number}.csv", "w", encoding="utf-8") as file:
            file.write("y;n;id;name;x\n" + line + "\n")
    read = lambda **more: read_training_files(
        spark, f"{scratch}/part-*.csv", "csv", f"{scratch}/schema", "id", "y", sep=";", missing="?", **more
    )
    low, high = read().orderBy("key").collect()
    assert (low.key, tuple(low.features)) == (-1, ("", 2.5, 0.0)) and abs(low.label - 0.1) < 1e-8 and low.label != 0.1
    assert high.key == 9007199254740993 and high.features.name == 'a;"b\n' and math.isnan(high.features.x)
    assert high.label == 0
    assert read().count() == 2
    assert read(predicting=True, columns=["x"]).select("key", "features.*").columns == ["key", "x"]
    assert read(predicting=True).columns == ["key", "features"]


def test_misfits_and_disagreeing_headers_fail(spark, scratch):
    save_schema(spark, SCHEMA, f"{scratch}/schema")
    for name, text in {"a": "id,name,x,n,y\n1,a,2,1.5,3\n", "b-1": "id,name,x,n,y\n1,a,2,3,4\n", "b-2": "id,name,x,y,n\n1,a,2,4,3\n"}.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    for pattern in ("a.csv", "b-*.csv"):
        with pytest.raises(Exception, match="not a bigint|header|FAILED_READ"):
            read_training_files(spark, f"{scratch}/{pattern}", "csv", f"{scratch}/schema", "id", "y").collect()


def test_record_files_by_pattern(spark, scratch):
    rows = spark.createDataFrame([([1], ["a"], [], [2], [0.5])], "id array<long>, name array<string>, x array<double>, n array<long>, y array<double>")
    for day in ("day-1", "day-2", "other"):
        write_tfrecords(rows, f"{scratch}/{day}")
    save_schema(spark, SCHEMA, f"{scratch}/schema")
    pattern = f"{scratch}/day-*/part-*"
    assert list_record_files(pattern) == sorted(list_record_files(f"{scratch}/day-1") + list_record_files(f"{scratch}/day-2"))
    found = read_training_files(spark, pattern, "tfrecords", f"{scratch}/schema", "id", "y").collect()
    assert [(r.key, tuple(r.features), r.label) for r in found] == [(1, ("a", 0.0, 2.0), 0.5)] * 2
    with pytest.raises(FileNotFoundError):
        list_record_files(f"{scratch}/none-*")
