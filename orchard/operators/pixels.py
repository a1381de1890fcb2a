"""NumPy kernels for one decoded image: ``(height, width, 3)`` uint8 arrays in B, G, R order.

These are small per-image helpers called from the Arrow UDFs of ``orchard.operators.images``;
Spark partitions and batches the images, the kernels only do the pixel arithmetic.

Arithmetic is in float64 (float32 for bilinear resizing, whose outputs may differ from the
exact formula by one step of rounding). After each step on a uint8 image the result is rounded half up
(``floor(x + 0.5)``) and clipped to 0..255, so a chain of steps equals the steps applied one
after another.
"""

from __future__ import annotations

import itertools

import numpy as np

# The six channel permutations in lexical order.
PERMUTATIONS = tuple(itertools.permutations((0, 1, 2)))


def to_uint8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255).astype(np.uint8)


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize; output (i, j) samples the source at ((i + 0.5) H / out_h - 0.5,
    (j + 0.5) W / out_w - 0.5), clamped to the image."""
    h, w = img.shape[:2]
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(np.int64)
    x0 = np.floor(xs).astype(np.int64)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None].astype(np.float32)
    wx = (xs - x0)[None, :, None].astype(np.float32)
    a = img.astype(np.float32)
    r0, r1 = a[y0], a[y1]
    top = r0[:, x0] * (1 - wx) + r0[:, x1] * wx
    bottom = r1[:, x0] * (1 - wx) + r1[:, x1] * wx
    return to_uint8(top * (1 - wy) + bottom * wy)


def center_crop(img: np.ndarray, crop_w: int, crop_h: int) -> np.ndarray:
    h, w = img.shape[:2]
    cw, ch = min(crop_w, w), min(crop_h, h)
    x0, y0 = (w - cw) // 2, (h - ch) // 2
    return img[y0 : y0 + ch, x0 : x0 + cw]


def crop_box(img: np.ndarray, x1: int, y1: int, x2: int, y2: int) -> np.ndarray | None:
    """Half-open rows [y1, y2) and columns [x1, x2), clipped; None when empty."""
    h, w = img.shape[:2]
    xa, xb = max(0, min(x1, w)), max(0, min(x2, w))
    ya, yb = max(0, min(y1, h)), max(0, min(y2, h))
    if xb <= xa or yb <= ya:
        return None
    return img[ya:yb, xa:xb]


def fill_box(img: np.ndarray, x1: float, y1: float, x2: float, y2: float, value: float) -> np.ndarray:
    """Paint the box with fractional corners (floored to pixels) with one value."""
    h, w = img.shape[:2]
    out = img.copy()
    out[int(np.floor(y1 * h)) : int(np.floor(y2 * h)), int(np.floor(x1 * w)) : int(np.floor(x2 * w)), :] = int(
        np.clip(value, 0, 255)
    )
    return out


def hflip(img: np.ndarray) -> np.ndarray:
    return img[:, ::-1, :]


def brightness(img: np.ndarray, delta: float) -> np.ndarray:
    return to_uint8(img.astype(np.float64) + delta)


def contrast(img: np.ndarray, factor: float) -> np.ndarray:
    a = img.astype(np.float64)
    m = a.mean()
    return to_uint8((a - m) * factor + m)


def permute_channels(img: np.ndarray, index: int) -> np.ndarray:
    return img[..., list(PERMUTATIONS[index % 6])]


def _bgr_to_hsv(img: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a = img.astype(np.float64) / 255.0
    b, g, r = a[..., 0], a[..., 1], a[..., 2]
    mx = np.maximum(np.maximum(r, g), b)
    mn = np.minimum(np.minimum(r, g), b)
    d = mx - mn
    safe = np.where(d == 0, 1.0, d)
    hue = np.where(
        mx == r,
        np.mod((g - b) / safe, 6.0),
        np.where(mx == g, (b - r) / safe + 2.0, (r - g) / safe + 4.0),
    ) * 60.0
    hue = np.where(d == 0, 0.0, hue)
    sat = np.where(mx > 0, d / np.where(mx > 0, mx, 1.0), 0.0)
    return hue, sat, mx


def _hsv_to_bgr(hue: np.ndarray, sat: np.ndarray, val: np.ndarray) -> np.ndarray:
    c = val * sat
    hp = np.mod(hue, 360.0) / 60.0
    x = c * (1 - np.abs(np.mod(hp, 2.0) - 1))
    m = val - c
    sector = np.floor(hp).astype(np.int64) % 6
    zeros = np.zeros_like(c)
    r = np.choose(sector, [c, x, zeros, zeros, x, c])
    g = np.choose(sector, [x, c, c, x, zeros, zeros])
    b = np.choose(sector, [zeros, zeros, x, c, c, x])
    out = np.stack([b + m, g + m, r + m], axis=-1) * 255.0
    return to_uint8(out)


def rotate_hue(img: np.ndarray, degrees: float) -> np.ndarray:
    hue, sat, val = _bgr_to_hsv(img)
    return _hsv_to_bgr(np.mod(hue + degrees, 360.0), sat, val)


def scale_saturation(img: np.ndarray, factor: float) -> np.ndarray:
    hue, sat, val = _bgr_to_hsv(img)
    return _hsv_to_bgr(hue, np.clip(sat * factor, 0.0, 1.0), val)


def expand(img: np.ndarray, ratio: float, ux: float, uy: float, fill_bgr: tuple[float, float, float]) -> np.ndarray:
    """Paste the image on a canvas ``floor(size * ratio)`` filled with one colour, at the
    offset ``floor(u * (slack + 1))`` in each direction."""
    h, w = img.shape[:2]
    eh, ew = int(np.floor(h * ratio)), int(np.floor(w * ratio))
    eh, ew = max(eh, h), max(ew, w)
    canvas = np.empty((eh, ew, 3), dtype=np.uint8)
    canvas[...] = np.array([int(v) for v in fill_bgr], dtype=np.uint8)
    x0 = min(int(np.floor(ux * (ew - w + 1))), ew - w)
    y0 = min(int(np.floor(uy * (eh - h + 1))), eh - h)
    canvas[y0 : y0 + h, x0 : x0 + w] = img
    return canvas


def channel_normalize(img: np.ndarray, mean_bgr, std_bgr) -> np.ndarray:
    """(byte - mean) / std per channel, float32, no rounding or clipping."""
    a = img.astype(np.float64)
    return ((a - np.asarray(mean_bgr, dtype=np.float64)) / np.asarray(std_bgr, dtype=np.float64)).astype(np.float32)


def to_chw(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.transpose(img, (2, 0, 1)))
