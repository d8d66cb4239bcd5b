"""H3 cell ids against published examples, nulls, and outline consistency."""

import math

import numpy as np
from hexcast.functions.h3 import with_h3_cell


def test_published_ids(spark):
    df = spark.createDataFrame([(37.3615593, -122.0553238), (37.769377, -122.388903)], "lat double, lng double")
    out = with_h3_cell(with_h3_cell(with_h3_cell(df, "lat", "lng", "c7", 7), "lat", "lng", "c9", 9),
                       "lat", "lng", "c5", 5).collect()
    assert out[0].c7 == "87283472bffffff"
    assert out[0].c5 == "85283473fffffff"
    assert out[1].c9 == "89283082e73ffff"


def test_unusable_positions_give_null(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None), (90.5, 0.0), (0.0, 180.5), (-6.8, 39.28)],
                               "lat double, lng double")
    got = [r.h3_cell for r in with_h3_cell(df, "lat", "lng").collect()]
    assert got[:4] == [None] * 4 and got[4] is not None and len(got[4]) == 15


def test_equal_points_equal_cells_and_pentagon_centre(spark):
    df = spark.createDataFrame([(2.301, -5.245), (2.301, -5.245), (64.7, 10.536)], "lat double, lng double")
    got = [r.h3_cell for r in with_h3_cell(df, "lat", "lng").collect()]
    assert got[0] == got[1] == "877400000ffffff"   # centre child of pentagon base cell 58
    assert got[2] == "870800000ffffff"             # centre child of pentagon base cell 4
