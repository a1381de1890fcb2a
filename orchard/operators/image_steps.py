"""Chains of image steps that the user puts together, run on each image in one pass.

A step is one of the functions below with its arguments, or any function of the user's own that takes the
pixels of one image (height x width x 3 bytes, in B, G, R order) and returns new ones. A chain gives what its
steps give one after another, but images go to Python and back only once.

Random steps draw as the single transforms of ``orchard.plans.photos`` do: from the seed, the photo's id and
the step's name. To use a random step twice with different draws, give it another ``seed``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.functions.keyed_random import uniform
from orchard.operators import pixels as px
from orchard.operators.images import MEAN_B, MEAN_G, MEAN_R, map_images

Pixels = np.ndarray


@dataclass(frozen=True)
class ImageStep:
    """``run(pixels, draws)`` gives new pixels, or None to drop the image. It gets ``draws`` numbers in [0, 1)."""

    name: str
    run: Callable[[Pixels, np.ndarray], Pixels | None]
    draws: int = 0
    seed: int = 1


def resize(out_h: int = 300, out_w: int = 300) -> ImageStep:
    return ImageStep("resize", lambda img, u: px.resize_bilinear(img, out_h, out_w))


def center_crop(crop_w: int = 200, crop_h: int = 200) -> ImageStep:
    return ImageStep("center_crop", lambda img, u: px.center_crop(img, crop_w, crop_h))


def fixed_crop(x1: float = 0, y1: float = 0, x2: float = 200, y2: float = 200, normalized: bool = False) -> ImageStep:
    """Images that lie outside the box are dropped."""

    def run(img: Pixels, u: np.ndarray) -> Pixels | None:
        h, w = img.shape[:2] if normalized else (1, 1)
        return px.crop_box(img, math.floor(x1 * w), math.floor(y1 * h), math.floor(x2 * w), math.floor(y2 * h))

    return ImageStep("fixed_crop", run)


def fill(x1: float = 0.0, y1: float = 0.0, x2: float = 0.5, y2: float = 0.5, value: int = 255) -> ImageStep:
    return ImageStep("fill", lambda img, u: px.fill_box(img, x1, y1, x2, y2, value))


def hflip() -> ImageStep:
    return ImageStep("hflip", lambda img, u: px.hflip(img))


def _scaled(img: Pixels, size: int, max_size: int) -> Pixels:
    h, w = img.shape[:2]
    scale = min(size / min(h, w), max_size / max(h, w))
    return px.resize_bilinear(img, math.floor(h * scale + 0.5), math.floor(w * scale + 0.5))


def aspect_scale(size: int = 200, max_size: int = 3000) -> ImageStep:
    return ImageStep("aspect_scale", lambda img, u: _scaled(img, size, max_size))


def random_aspect_scale(sizes: Sequence[int] = (100, 300), max_size: int = 3000, seed: int = 1) -> ImageStep:
    return ImageStep("random_aspect_scale", lambda img, u: _scaled(img, sizes[math.floor(u[0] * len(sizes))], max_size), 1, seed)


def random_crop(crop_w: int = 200, crop_h: int = 200, seed: int = 1) -> ImageStep:
    def run(img: Pixels, u: np.ndarray) -> Pixels | None:
        w, h = min(img.shape[1], crop_w), min(img.shape[0], crop_h)
        x, y = math.floor(u[0] * (img.shape[1] - w + 1)), math.floor(u[1] * (img.shape[0] - h + 1))
        return px.crop_box(img, x, y, x + w, y + h)

    return ImageStep("random_crop", run, 2, seed)


def expand(max_expand_ratio: float = 2.0, means_r: float = MEAN_R, means_g: float = MEAN_G, means_b: float = MEAN_B, seed: int = 1) -> ImageStep:
    colour = (means_b, means_g, means_r)
    return ImageStep("expand", lambda img, u: px.expand(img, 1.0 + u[0] * (max_expand_ratio - 1.0), u[1], u[2], colour), 3, seed)


def brightness(low: float = 0.0, high: float = 32.0, seed: int = 1) -> ImageStep:
    return ImageStep("brightness", lambda img, u: px.brightness(img, low + u[0] * (high - low)), 1, seed)


def hue(low: float = -18.0, high: float = 18.0, seed: int = 1) -> ImageStep:
    return ImageStep("hue", lambda img, u: px.rotate_hue(img, low + u[0] * (high - low)), 1, seed)


def saturation(low: float = 10.0, high: float = 20.0, seed: int = 1) -> ImageStep:
    return ImageStep("saturation", lambda img, u: px.scale_saturation(img, low + u[0] * (high - low)), 1, seed)


def channel_order(seed: int = 1) -> ImageStep:
    return ImageStep("channel_order", lambda img, u: px.permute_channels(img, math.floor(u[0] * 6)), 1, seed)


def color_jitter(seed: int = 1) -> ImageStep:
    """Brightness, contrast, hue and saturation, each by a chance of one half."""
    changes = ((px.brightness, -32.0, 32.0), (px.contrast, 0.5, 1.5), (px.rotate_hue, -18.0, 18.0), (px.scale_saturation, 0.5, 1.5))

    def run(img: Pixels, u: np.ndarray) -> Pixels:
        for (change, low, high), chance, place in zip(changes, u[::2], u[1::2], strict=True):
            img = change(img, low + place * (high - low)) if chance < 0.5 else img
        return img

    return ImageStep("jitter", run, 8, seed)


def _own(function: Callable[[Pixels], Pixels]) -> ImageStep:
    """A step from the user's function, which may change the pixels in place."""
    name = getattr(function, "__name__", str(function))

    def run(img: Pixels, u: np.ndarray) -> Pixels | None:
        out = function(img.copy())
        if out is not None and (getattr(out, "dtype", None) != np.uint8 or out.ndim != 3 or out.shape[2] != 3):
            raise ValueError(f"image step {name} must return an array of bytes, height x width x 3")
        return out

    return ImageStep(name, run)


def chain(image: Column, steps: Sequence[ImageStep | Callable[[Pixels], Pixels]], key: str = "photo_id") -> Column:
    """``image`` after all ``steps``, in their order; without steps, the image itself."""
    steps = [s if isinstance(s, ImageStep) else _own(s) for s in steps]
    if not steps:
        return image
    draws = [uniform(s.seed, key, F.lit(s.name), F.lit(i)) for s in steps for i in range(s.draws)]

    def run(img: Pixels, u: np.ndarray) -> Pixels | None:
        used = 0
        for step in steps:
            img = step.run(img, u[used : used + step.draws])
            used += step.draws
            if img is None:
                return None
        return img

    return map_images(image, run, draws)
