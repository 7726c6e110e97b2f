"""Gauss-Krueger (D48, Bessel 1841) to WGS84, as native Column arithmetic.

Inverse transverse Mercator on the Bessel ellipsoid, then a position-vector
seven-parameter Helmert shift in Earth-centred coordinates, then back to
latitude and longitude on WGS84.  Every step is a Spark expression, so the
conversion runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bessel 1841 ellipsoid and the Slovenian D48 Gauss-Krueger grid.
BESSEL_A = 6377397.155
BESSEL_INV_F = 299.1528128
CENTRAL_MERIDIAN_DEG = 15.0
SCALE = 0.9999
FALSE_EASTING = 500000.0
FALSE_NORTHING = -5000000.0

# D48 -> WGS84 position-vector Helmert parameters: translation in metres,
# rotation in arc seconds, scale in parts per million.
HELMERT_T = (409.545, 72.164, 486.872)
HELMERT_R_ARCSEC = (3.085957, 5.469110, -11.020289)
HELMERT_S_PPM = 17.919665

WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563


def _ellipsoid(a: float, inv_f: float):
    f = 1.0 / inv_f
    e2 = 2 * f - f * f
    b = a * (1 - f)
    return a, b, e2, e2 / (1 - e2)


def gk_to_wgs84(df: DataFrame, easting: str, northing: str,
                lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Add WGS84 ``lat`` and ``lng`` (degrees) for D48 grid coordinates.

    Each stage is its own projection of named columns, so every intermediate
    value is computed once per row; nesting the formulas as one expression
    would repeat shared sub-terms and blow up the plan.
    """
    a, _, e2, ep2 = _ellipsoid(BESSEL_A, BESSEL_INV_F)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    c = F.col
    keep = [x for x in df.columns if x not in (lat, lng)]
    tmp = ["_mu", "_phi1", "_x", "_s1", "_c1", "_t1", "_cc", "_tt", "_n1", "_r1", "_d",
           "_phi", "_lam", "_gx", "_gy", "_gz", "_wx", "_wy", "_wz", "_p", "_th"]
    out = df.select(*keep,
                    (c(easting) - FALSE_EASTING).alias("_x"),
                    ((c(northing) - FALSE_NORTHING) / SCALE
                     / (a * (1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256))).alias("_mu"))
    mu = c("_mu")
    out = out.withColumn("_phi1", mu
                         + (3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu)
                         + (21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
                         + (151 * e1 ** 3 / 96) * F.sin(6 * mu)
                         + (1097 * e1 ** 4 / 512) * F.sin(8 * mu))
    out = out.withColumns({"_s1": F.sin("_phi1"), "_c1": F.cos("_phi1"), "_t1": F.tan("_phi1")})
    out = out.withColumns({
        "_cc": ep2 * c("_c1") * c("_c1"),
        "_tt": c("_t1") * c("_t1"),
        "_n1": a / F.sqrt(1 - e2 * c("_s1") * c("_s1")),
        "_r1": a * (1 - e2) / F.pow(1 - e2 * c("_s1") * c("_s1"), 1.5)})
    out = out.withColumn("_d", c("_x") / (c("_n1") * SCALE))
    d, cc, tt = c("_d"), c("_cc"), c("_tt")
    out = out.withColumns({
        "_phi": c("_phi1") - (c("_n1") * c("_t1") / c("_r1")) * (
            d * d / 2
            - (5 + 3 * tt + 10 * cc - 4 * cc * cc - 9 * ep2) * F.pow(d, 4) / 24
            + (61 + 90 * tt + 298 * cc + 45 * tt * tt - 252 * ep2 - 3 * cc * cc)
            * F.pow(d, 6) / 720),
        "_lam": F.lit(math.radians(CENTRAL_MERIDIAN_DEG)) + (
            d - (1 + 2 * tt + cc) * F.pow(d, 3) / 6
            + (5 - 2 * cc + 28 * tt - 3 * cc * cc + 8 * ep2 + 24 * tt * tt)
            * F.pow(d, 5) / 120) / c("_c1")})

    # Bessel geodetic (height 0) to Earth-centred coordinates.
    out = out.withColumn("_n1", a / F.sqrt(1 - e2 * F.sin("_phi") * F.sin("_phi")))
    out = out.withColumns({
        "_gx": c("_n1") * F.cos("_phi") * F.cos("_lam"),
        "_gy": c("_n1") * F.cos("_phi") * F.sin("_lam"),
        "_gz": c("_n1") * (1 - e2) * F.sin("_phi")})

    # Position-vector Helmert transformation.
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R_ARCSEC)
    k = 1 + HELMERT_S_PPM * 1e-6
    gx, gy, gz = c("_gx"), c("_gy"), c("_gz")
    out = out.withColumns({
        "_wx": tx + k * (gx - rz * gy + ry * gz),
        "_wy": ty + k * (rz * gx + gy - rx * gz),
        "_wz": tz + k * (-ry * gx + rx * gy + gz)})

    # Earth-centred to WGS84 geodetic (Bowring's closed form).
    wa, wb, we2, wep2 = _ellipsoid(WGS84_A, WGS84_INV_F)
    out = out.withColumn("_p", F.sqrt(c("_wx") * c("_wx") + c("_wy") * c("_wy")))
    out = out.withColumn("_th", F.atan2(c("_wz") * wa, c("_p") * wb))
    out = out.withColumns({
        lat: F.degrees(F.atan2(c("_wz") + wep2 * wb * F.pow(F.sin("_th"), 3),
                               c("_p") - we2 * wa * F.pow(F.cos("_th"), 3))),
        lng: F.degrees(F.atan2("_wy", "_wx"))})
    return out.drop(*tmp)
