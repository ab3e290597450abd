import csv
import re

import pytest
from pyspark.sql import types as T
from harrow.plans.ratings_preparation import prepare_ratings, prepared_rows, quarantine

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
INTEGRAL = re.compile(r"-?[0-9]+(\.0+)?")


def split_fields(line):
    """Brute-force quote-aware split: a field is quoted only when it is well formed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, ok = i + 1, False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    ok = j + 1 == n or line[j + 1] == ","
                    break
                j += 1
            if ok:
                fields.append(line[i + 1 : j].replace('""', '"'))
                i = j + 1
                if i == n:
                    return fields
                i += 1
                continue
        k = line.find(",", i)
        if k < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:k])
        i = k + 1


def reason_of(line):
    line = line[:-1] if line.endswith("\r") else line
    f = split_fields(line)
    if len(f) != 4:
        return "field_count"
    if any(x == "" for x in f):
        return "empty_field"
    if not (INTEGRAL.fullmatch(f[0]) and INTEGRAL.fullmatch(f[1])):
        return "bad_id"
    if not (DECIMAL.fullmatch(f[2]) and DECIMAL.fullmatch(f[3])):
        return "bad_number"
    return None


def test_split_matches_csv_module_on_well_formed_lines():
    for line in ['1,"a,b",2.5', '2,,', '3,"x""y",1', ',,', '"",x', 'a']:
        assert split_fields(line) == next(csv.reader([line]))


def brute_force_types(rows):
    header = split_fields(next(r.line for r in rows if r.line_no == 1).rstrip("\r"))
    numeric = [True] * len(header)
    for r in rows:
        if r.line_no == 1:
            continue
        f = split_fields(r.line[:-1] if r.line.endswith("\r") else r.line)
        if len(f) == len(header):
            numeric = [ok and (v == "" or bool(DECIMAL.fullmatch(v))) for ok, v in zip(numeric, f)]
    kinds = ["long" if n in ("userId", "movieId") else ("float" if ok else "string") for n, ok in zip(header, numeric)]
    return [(i + 1, n, k) for i, (n, k) in enumerate(zip(header, kinds))]


def test_preparation_quarantines_what_it_leaves_out(spark, scratch):
    # Made-up lines: a long quoted field, an id beyond 64 bits, and a timestamp beyond 64 bits.
    texts = ["userId,movieId,rating,timestamp", '"' + "a" * 1_000_000 + '",2,3.0,4', "99999999999999999999,2,3.0,4\r", "1,2,3.0," + "9" * 30, "1,2,,4"]
    lines = spark.createDataFrame([("f.csv", n + 1, t) for n, t in enumerate(texts)], "file_name string, line_no long, line string")
    prepared = prepare_ratings(spark, lines, scratch + "/out")
    aside = {r.line_no: (r.reason, r.line) for r in quarantine(spark, prepared).collect()}
    assert aside == {2: ("bad_id", texts[1]), 3: ("bad_id", texts[2][:-1]), 5: ("empty_field", texts[4])}
    rows = prepared_rows(spark, prepared).orderBy("orientation").collect()
    assert [(r["keys"], r["indices"], r["values"]) for r in rows] == [([1], [2], [3.0]), ([2], [1], [3.0])]
