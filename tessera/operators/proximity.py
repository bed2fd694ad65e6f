"""Sums over everything near a place, without comparing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import EARTH_RADIUS_KM
from tessera.operators.udf import ensure_importable

#: Width of a tile, in radii.
TILE = 4
#: Places in a block, the smallest unit that is summed as a whole.
BLOCK = 16
#: Blocks that look for their surroundings at a time, and pairs of blocks whose places are compared at a time.
BLOCKS, PAIRS = 1024, 16_384


def _block_sums(lat: np.ndarray, long: np.ndarray, home: np.ndarray, values: np.ndarray, radius_km: float) -> np.ndarray:
    """For each place, the sums of the columns of ``values`` over the places within the radius; right for ``home`` places.

    The places are halved again and again along their widest side, down to
    blocks of a few. A part that lies within the radius of a whole block adds
    its sums at once, one that lies beyond it is left out, and others are
    looked at by halves. Only blocks on the rim are compared place by place.
    """
    depth = max(0, math.ceil(math.log2(len(lat) / BLOCK)))
    places = BLOCK << depth
    # the last place fills up the blocks, without a value
    order = np.minimum(np.arange(places), len(lat) - 1)
    real = np.arange(places) < len(lat)
    phi, lam = np.radians(lat), np.radians(long)
    point = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], 1)[order]
    spot = np.arange(places)
    low, high = [], []
    for level in range(depth + 1):
        parts = point[spot].reshape(1 << level, -1, 3)
        low.append(parts.min(1))
        high.append(parts.max(1))
        if level < depth:
            axis = (high[-1] - low[-1]).argmax(1)
            along = np.take_along_axis(parts, axis[:, None, None], 2)[:, :, 0]
            spot = np.take_along_axis(spot.reshape(along.shape), np.argsort(along, 1), 1).ravel()
    point, order, real = point[spot].reshape(-1, BLOCK, 3), order[spot], real[spot]
    phi, lam = phi[order].reshape(-1, BLOCK), lam[order].reshape(-1, BLOCK)
    given = np.where(real[:, None], values[order], 0)
    sums = [given.reshape(1 << level, -1, given.shape[1]).sum(1) for level in range(depth + 1)]
    given = given.reshape(-1, BLOCK, given.shape[1])
    found = np.zeros_like(given)

    angle = radius_km / EARTH_RADIUS_KM
    chord, cosine = (2 * math.sin(angle / 2)) ** 2, math.cos(angle)
    asking = np.flatnonzero((home[order] & real).reshape(-1, BLOCK).any(1))
    for start in range(0, len(asking), BLOCKS):
        a = asking[start : start + BLOCKS]
        b = np.zeros_like(a)
        for level in range(depth + 1):
            ahead, behind = low[level][b] - high[depth][a], low[depth][a] - high[level][b]
            nearest = (np.maximum(np.maximum(ahead, behind), 0) ** 2).sum(1)
            farthest = (np.minimum(ahead, behind) ** 2).sum(1)
            whole = farthest < chord * (1 - 1e-6)
            np.add.at(found, a[whole], sums[level][b[whole], None])
            rim = ~whole & (nearest <= chord * (1 + 1e-6))
            a, b = a[rim], b[rim]
            if level < depth:
                a, b = np.repeat(a, 2), (2 * b[:, None] + [0, 1]).ravel()
        for first in range(0, len(a), PAIRS):
            x, y = a[first : first + PAIRS], b[first : first + PAIRS]
            dot = point[x] @ point[y].transpose(0, 2, 1)
            near = dot > cosine
            # so close to the radius, the distance formula decides
            n, i, j = np.nonzero(np.abs(dot - cosine) < 1e-14)
            p, q = (x[n], i), (y[n], j)
            exact = np.sin(phi[p]) * np.sin(phi[q]) + np.cos(phi[p]) * np.cos(phi[q]) * np.cos(lam[q] - lam[p])
            near[n, i, j] = EARTH_RADIUS_KM * np.arccos(np.clip(exact, -1, 1)) < radius_km
            np.add.at(found, x, near.astype(float) @ given[y])
    result = np.empty_like(values)
    result[order[real]] = found.reshape(places, -1)[real]
    return result


def sums_within(places: DataFrame, radius_km: float, values: list[str]) -> DataFrame:
    """Per place, the sums of ``values`` over all places strictly within the radius, itself included.

    ``places`` has one row per distinct (lat, long), none of them NULL or NaN;
    a NULL value counts as 0.  Sums are doubles, so whole numbers are exact
    up to 2^53.  Places are dealt to cubes, a few radii wide,
    that cut through the globe, and each also goes to the cubes that its
    radius reaches into, so this also holds at the poles and across 180
    degrees.  A task holds the places of one cube and its rim, and compares
    only those whose distance is close to the radius one by one.
    """
    width = radius_km / EARTH_RADIUS_KM
    if not 0 < width < math.pi:
        raise ValueError("the radius must be above 0 and below half the way around the globe")
    ensure_importable(places.sparkSession)
    lat, long = F.radians("lat"), F.radians("long")
    # A chord is never longer than its arc; the small margin covers rounding.
    reach, home, dealt = width * (1 + 1e-6), F.lit(True), places
    cube = {"_x": F.cos(lat) * F.cos(long), "_y": F.cos(lat) * F.sin(long), "_z": F.sin(lat)}
    for name, c in cube.items():
        own, first, last = (F.floor((c + shift) / (TILE * width)) for shift in (0, -reach, reach))
        dealt = dealt.withColumn(name, F.explode(F.sequence(first, last)))
        home = home & (F.col(name) == own)
    numbers = [F.coalesce(F.col(v).cast("double"), F.lit(0.0)).alias(v) for v in values]
    dealt = dealt.select(*cube, "lat", "long", home.alias("_home"), *numbers)

    def near(table: pa.Table) -> pa.Table:
        home = table["_home"].to_numpy()
        if home.any():
            given = np.stack([table[v].to_numpy() for v in values], 1)
            sums = _block_sums(table["lat"].to_numpy(), table["long"].to_numpy(), home, given, radius_km)
            table = pa.table({"lat": table["lat"], "long": table["long"], **dict(zip(values, sums.T))})
        return table.select(["lat", "long", *values]).filter(pa.array(home))

    return dealt.groupBy(*cube).applyInArrow(near, ", ".join(f"`{c}` double" for c in ["lat", "long", *values]))
