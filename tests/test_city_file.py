"""City files: every value comes back as written, and unusable records are set aside."""

import pytest

from stratus.plans.city_import import import_city_file
from stratus.sources.tables import last_version

ODD = [
    ("St. John's", "Arlenia", 1.5, 2.5), (' "quoted", and \\ more ', "", None, None), ("two\nlines\r\nand three", None, -90.0, 180.0), ("", "X", 1.0, 1.0),
    ("\\N", "null", 0.1 + 0.2, 1e-7), ("été", " ", None, 3.0), ("#comment", "'", 91.0, 0.0), ("NA", "\t", float("nan"), 0.0),
]


def test_records_that_tell_nothing_sure_are_set_aside(spark, tmp_path):
    file = tmp_path / "cities.csv"
    rows = ["a,X,1,2", "a,X,1.0,2", "b,X,1,2", "b,Y,1,2", "c,X,,", "c,X,,", "d,X,1,", "e,X,north,2", 'f,X,1,"181"', ",X,1,2", '"",X,1,2', "g,,5,6", "g,X,1000,6", "h,X,1d,2"]
    file.write_text("City,Country,Latitude,Longitude\n" + "\n".join(rows) + "\n")  # made-up rows
    found = import_city_file(spark, str(file), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, found)) == [("a", "X", 1.0, 2.0), ("c", "X", None, None), ("g", None, 5.0, 6.0)]
    aside = spark.read.parquet(last_version(spark, str(tmp_path / "out/quarantine"))[1]).collect()
    assert sorted((r.city or "", r.reason) for r in aside) == [
        ("", "no_city"), ("", "no_city"), ("b", "ambiguous"), ("b", "ambiguous"), ("d", "half_a_place"), ("e", "bad_place"), ("f", "bad_place"), ("g", "bad_place"), ("h", "bad_place"),
    ]
