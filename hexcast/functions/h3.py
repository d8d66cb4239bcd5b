"""H3 cell ids and outlines of DataFrame columns.

Ids are computed with numpy on the Arrow batches of each scan task.  Outlines, needed once
per distinct cell, are column expressions: a cell's centre is its base cell's plus one step
per resolution, and its corners are laid from the plane of one icosahedron face onto the
faces that they really lie on.
"""

from __future__ import annotations

import cmath
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexcast.functions import h3_grid as g

_ROT_TABLE = g.rotate_ccw_table()
_IS_PENT = [1 if off is not None else 0 for _, _, off in g.BASE_CELL_HOME]
_HOME_FACE = [f for f, _, _ in g.BASE_CELL_HOME]
_HOME = [complex(*g.ijk_to_hex2d(*ijk)) for _, ijk, _ in g.BASE_CELL_HOME]
#: Steps of the digits 0 to 6 on the plane at even resolutions, then at odd ones, which are turned.
_STEPS = [turn * complex(*g.ijk_to_hex2d(d >> 2 & 1, d >> 1 & 1, d & 1)) for turn in (1, cmath.exp(1j * g.AP7_ROT_RADS)) for d in range(7)]


def _sphere(lat: float, lng: float) -> tuple[float, float, float]:
    return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)


def _axis(face: int, x: float, y: float) -> list[float]:
    """The direction in space of a unit step on a face's plane."""
    centre, point = g.face_center_xyz(face), _sphere(*g.hex2d_to_geo(x, y, face, 0))
    along = sum(a * b for a, b in zip(centre, point))
    return [p / along - c for p, c in zip(point, centre)]


#: Centre of each face, and the steps along x and y, as nine numbers.
_FRAMES = [[*g.face_center_xyz(f), *_axis(f, 1, 0), *_axis(f, 0, 1)] for f in range(20)]


def _edges() -> list[list[float]]:
    """For each edge of each face: the direction and distance of the edge from the centre, the face
    beyond it, and the turn and shift that take a point of the plane to that face's plane."""
    corners = [g.base_cell_centers()[c] for c, (_, _, off) in enumerate(g.BASE_CELL_HOME) if off is not None]
    at = [{c: complex(*g.geo_to_hex2d_on_face(*corner, f, 0)) for c, corner in enumerate(corners)
           if sum(a * b for a, b in zip(_sphere(*corner), g.face_center_xyz(f))) > 0.7} for f in range(20)]
    out = []
    for mine in at:
        for other, theirs in enumerate(at):
            shared = sorted(mine.keys() & theirs.keys())
            if len(shared) == 2:
                a, b = shared
                turn = (theirs[b] - theirs[a]) / (mine[b] - mine[a])
                shift, middle = theirs[a] - turn * mine[a], (mine[a] + mine[b]) / 2
                out.append([middle.real / abs(middle), middle.imag / abs(middle), abs(middle), other, turn.real, turn.imag, shift.real, shift.imag])
    return out


_EDGES = _edges()


def _table(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _at(values, index: Column) -> Column:
    """values[index] for a 0-based integer column."""
    return F.element_at(_table(values), (index + 1).cast("int"))


def with_h3_cell(df: DataFrame, lat: str, lng: str, out: str = "h3_cell", res: int = 7) -> DataFrame:
    """Add ``out``: the H3 cell (15 lower-case hex digits) of (lat, lng) degrees.

    Null when a coordinate is null, |lat| > 90 or |lng| > 180.  The grid
    math runs vectorised (numpy) on Arrow batches inside each task; callers
    should narrow the rows to what they need first, as the cell is computed
    in the scan stage before any shuffle.
    """
    return df.withColumn(out, _cell_udf(res)(F.col(f"`{lat}`"), F.col(f"`{lng}`")))


_UDFS: dict[int, object] = {}


def _cell_udf(res: int):
    if res not in _UDFS:
        @F.pandas_udf("string")
        def cell(lat: pd.Series, lng: pd.Series) -> pd.Series:
            return pd.Series(g.latlng_to_cell_array(lat.to_numpy("float64", na_value=float("nan")),
                                                    lng.to_numpy("float64", na_value=float("nan")), res),
                             dtype="object")

        _UDFS[res] = cell
    return _UDFS[res]


def _centre(idx: Column, res: Column, base: Column) -> Column:
    """Place (x, y) of a cell's centre on the plane of its base cell's home face."""
    digit = lambda r: F.call_function("shiftright", idx, 45 - 3 * r).bitwiseAND(7).cast("int")
    levels = F.when(res > 0, F.sequence(F.lit(1), res)).otherwise(F.array().cast("array<int>"))
    lead = F.get(F.filter(F.transform(levels, digit), lambda d: d != 0), 0)
    # Around a pentagon one of six directions is missing, and those after it close up by a turn.
    turn = F.when((_at(_IS_PENT, base) == 1) & lead.isin(4, 5), 5).otherwise(0)

    def step(at: Column, r: Column) -> Column:
        which = 7 * (r % 2) + _at(_ROT_TABLE, turn * 7 + digit(r))
        size = F.pow(F.lit(g.RSQRT7), r)
        return F.struct((at["x"] + size * _at([s.real for s in _STEPS], which)).alias("x"), (at["y"] + size * _at([s.imag for s in _STEPS], which)).alias("y"))

    start = F.struct(_at([h.real for h in _HOME], base).alias("x"), _at([h.imag for h in _HOME], base).alias("y"))
    return F.aggregate(levels, start, step)


def _point(face: Column, x: Column, y: Column) -> Column:
    return F.struct(face.cast("int").alias("face"), x.alias("x"), y.alias("y"))


def _onto_next_face(points: Column) -> Column:
    """Points beyond an edge of their face, moved to the plane of the face on the other side."""
    edge = lambda column, i: _at([e[column] for e in _EDGES], i)

    def crossed(p: Column) -> Column:
        beyond = [(edge(0, p["face"] * 3 + k) * p["x"] + edge(1, p["face"] * 3 + k) * p["y"] - edge(2, p["face"] * 3 + k)) for k in range(3)]
        return F.struct(p.alias("p"), F.array_max(F.array(*[F.struct(b, p["face"] * 3 + k) for k, b in enumerate(beyond)])).alias("most"))

    def moved(c: Column) -> Column:
        p, i = c["p"], c["most"]["col2"]
        x = edge(4, i) * p["x"] - edge(5, i) * p["y"] + edge(6, i)
        y = edge(5, i) * p["x"] + edge(4, i) * p["y"] + edge(7, i)
        return F.when(c["most"]["col1"] > 1e-12, _point(edge(3, i), x, y)).otherwise(p)

    return F.transform(F.transform(points, crossed), moved)


def _lng_lat(p: Column) -> Column:
    x, y, z = (_at([f[i] for f in _FRAMES], p["face"]) + p["x"] * _at([f[i + 3] for f in _FRAMES], p["face"]) + p["y"] * _at([f[i + 6] for f in _FRAMES], p["face"]) for i in range(3))
    return F.array(F.degrees(F.atan2(y, x)), F.degrees(F.atan2(z, F.sqrt(x * x + y * y))))


def with_h3_boundary(df: DataFrame, cell: str, out: str = "boundary") -> DataFrame:
    """Add ``out``: the cell outline as closed [longitude, latitude] pairs in degrees.

    Corners follow the grid's own order, counter-clockwise from the i-axis; the first is repeated
    at the end.  Each lies where its own icosahedron face has it; edges that cross from one face
    to another get no extra corner there.
    """
    idx = F.conv(F.col(cell), 16, 10).cast("decimal(20,0)").cast("long")
    res, base = F.shiftright(idx, 52).bitwiseAND(15).cast("int"), F.shiftright(idx, 45).bitwiseAND(127).cast("int")
    facts = F.struct(_centre(idx, res, base).alias("at"), res.alias("res"), _at(_HOME_FACE, base).alias("face"))

    def corners(c: Column) -> Column:
        size = F.pow(F.lit(g.RSQRT7), c["res"]) / math.sqrt(3)
        angle = lambda k: F.radians(30.0 + 60.0 * k) + (c["res"] % 2) * g.AP7_ROT_RADS
        return F.transform(F.sequence(F.lit(0), F.lit(5)), lambda k: _point(c["face"], c["at"]["x"] + size * F.cos(angle(k)), c["at"]["y"] + size * F.sin(angle(k))))

    points = F.get(F.transform(F.array(facts), corners), 0)
    # Around a corner of the icosahedron a base cell reaches over up to three edges.
    for _ in range(3):
        points = _onto_next_face(points)
    ring = F.transform(points, _lng_lat)
    return df.withColumn(out, F.when(F.col(cell).isNotNull(), F.concat(ring, F.slice(ring, 1, 1))))
