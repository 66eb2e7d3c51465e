"""Vectorised geodesics on the WGS84 ellipsoid (Vincenty 1975), for use inside tasks.

`direct` places buffer vertices at a ground distance and azimuth; `inverse` measures
clipped line pieces. Both iterate a fixed number of times with a convergence mask,
which is ample for the sub-100 km distances this library measures.
"""

from __future__ import annotations

import numpy as np

from geolens.functions.projection import WGS84_A, WGS84_B, WGS84_F


def direct(lon_deg, lat_deg, azimuth_deg, distance_m):
    """Destination (lon, lat) in degrees from start points, azimuths and distances."""
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    phi1 = np.radians(np.asarray(lat_deg, dtype=float))
    alpha1 = np.radians(np.asarray(azimuth_deg, dtype=float))
    s = np.asarray(distance_m, dtype=float)
    sin_a1, cos_a1 = np.sin(alpha1), np.cos(alpha1)
    tan_u1 = (1.0 - f) * np.tan(phi1)
    cos_u1 = 1.0 / np.sqrt(1.0 + tan_u1 * tan_u1)
    sin_u1 = tan_u1 * cos_u1
    sigma1 = np.arctan2(tan_u1, cos_a1)
    sin_alpha = cos_u1 * sin_a1
    cos2_alpha = 1.0 - sin_alpha * sin_alpha
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1.0 + u2 / 16384.0 * (4096.0 + u2 * (-768.0 + u2 * (320.0 - 175.0 * u2)))
    big_b = u2 / 1024.0 * (256.0 + u2 * (-128.0 + u2 * (74.0 - 47.0 * u2)))
    sigma = s / (b * big_a)
    for _ in range(20):
        cos_2sm = np.cos(2.0 * sigma1 + sigma)
        sin_s, cos_s = np.sin(sigma), np.cos(sigma)
        delta = big_b * sin_s * (
            cos_2sm
            + big_b / 4.0 * (
                cos_s * (-1.0 + 2.0 * cos_2sm * cos_2sm)
                - big_b / 6.0 * cos_2sm * (-3.0 + 4.0 * sin_s * sin_s) * (-3.0 + 4.0 * cos_2sm * cos_2sm)
            )
        )
        new_sigma = s / (b * big_a) + delta
        done = np.all(np.abs(new_sigma - sigma) < 1e-14)
        sigma = new_sigma
        if done:
            break
    cos_2sm = np.cos(2.0 * sigma1 + sigma)
    sin_s, cos_s = np.sin(sigma), np.cos(sigma)
    tmp = sin_u1 * sin_s - cos_u1 * cos_s * cos_a1
    phi2 = np.arctan2(
        sin_u1 * cos_s + cos_u1 * sin_s * cos_a1,
        (1.0 - f) * np.sqrt(sin_alpha * sin_alpha + tmp * tmp),
    )
    lam = np.arctan2(sin_s * sin_a1, cos_u1 * cos_s - sin_u1 * sin_s * cos_a1)
    c = f / 16.0 * cos2_alpha * (4.0 + f * (4.0 - 3.0 * cos2_alpha))
    big_l = lam - (1.0 - c) * f * sin_alpha * (
        sigma + c * sin_s * (cos_2sm + c * cos_s * (-1.0 + 2.0 * cos_2sm * cos_2sm))
    )
    lon2 = np.asarray(lon_deg, dtype=float) + np.degrees(big_l)
    return lon2, np.degrees(phi2)


def inverse(lon1, lat1, lon2, lat2):
    """Ground distance in metres between point arrays, in degrees."""
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    lon1 = np.asarray(lon1, dtype=float)
    lat1 = np.asarray(lat1, dtype=float)
    lon2 = np.asarray(lon2, dtype=float)
    lat2 = np.asarray(lat2, dtype=float)
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1.0 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1.0 - f) * np.tan(np.radians(lat2)))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    sin_sigma = np.zeros_like(lam)
    cos_sigma = np.ones_like(lam)
    sigma = np.zeros_like(lam)
    cos2_alpha = np.ones_like(lam)
    cos_2sm = np.zeros_like(lam)
    for _ in range(50):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        t1 = cos_u2 * sin_lam
        t2 = cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam
        sin_sigma = np.sqrt(t1 * t1 + t2 * t2)
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        safe = sin_sigma > 0
        sin_alpha = np.where(safe, cos_u1 * cos_u2 * sin_lam / np.where(safe, sin_sigma, 1.0), 0.0)
        cos2_alpha = 1.0 - sin_alpha * sin_alpha
        cos_2sm = np.where(cos2_alpha > 0, cos_sigma - 2.0 * sin_u1 * sin_u2 / np.where(cos2_alpha > 0, cos2_alpha, 1.0), 0.0)
        c = f / 16.0 * cos2_alpha * (4.0 + f * (4.0 - 3.0 * cos2_alpha))
        new_lam = big_l + (1.0 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1.0 + 2.0 * cos_2sm * cos_2sm))
        )
        done = np.all(np.abs(new_lam - lam) < 1e-13)
        lam = new_lam
        if done:
            break
    u_sq = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
    big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
    delta_sigma = big_b * sin_sigma * (
        cos_2sm
        + big_b / 4.0 * (
            cos_sigma * (-1.0 + 2.0 * cos_2sm * cos_2sm)
            - big_b / 6.0 * cos_2sm * (-3.0 + 4.0 * sin_sigma * sin_sigma) * (-3.0 + 4.0 * cos_2sm * cos_2sm)
        )
    )
    dist = b * big_a * (sigma - delta_sigma)
    return np.where((lon1 == lon2) & (lat1 == lat2), 0.0, dist)
