"""Image-table operators: DataFrame in, DataFrame out, over Spark's image struct.

Catalogue checks, path labels and channel conversion are built-in expressions. Pixel
transforms are Arrow UDFs: each Arrow batch of images goes to one Python worker and
each image is transformed with NumPy (``orchard.operators.pixels``). Every random choice is a
keyed draw computed as a Spark column from (seed, photo id, step), so a retry, a lost
executor or a repartition reproduces the same output. Transforms don't shuffle; jobs deal out images
only if their files give some cores nothing to do.

The UDFs are flagged non-deterministic only to stop the optimizer from copying a UDF call
into several expressions (for example into a filter on its output), which would run the
pixel work twice; their results are reproducible.

Wide rows: a 3 x 224 x 224 float tensor is about 600 KB, often far more than the image it was made
of. Results are therefore passed on whenever a task holds ``HELD_BYTES`` of them, so its memory does not
grow with the number of images in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.operators import pixels as px
from orchard.sources.tables import IMAGE_TYPE

TENSOR_TYPE = T.StructType(
    [
        T.StructField("shape", T.ArrayType(T.IntegerType()), True),
        T.StructField("data", T.ArrayType(T.FloatType()), True),
    ]
)

# Channel means used by the standard model-input chain, by colour.
MEAN_R, MEAN_G, MEAN_B = 123.0, 117.0, 104.0

MODE_BGR8 = 16
#: Tasks for each core if images have to be dealt out anew.
TASKS_PER_CORE = 2
#: Bytes of results that a task holds before it passes them on.
HELD_BYTES = 16 << 20


# ---------------------------------------------------------------------------
# Built-in expressions
# ---------------------------------------------------------------------------


def is_readable(image: Column) -> Column:
    """Positive size, 1, 3 or 4 channels, and a buffer of exactly height x width x channels."""
    h, w, c = image["height"], image["width"], image["nChannels"]
    return F.coalesce(
        (h > 0)
        & (w > 0)
        & c.isin(1, 3, 4)
        & (F.length(image["data"]) == h * w * c),
        F.lit(False),
    )


def to_bgr(image: Column) -> Column:
    """Three 8-bit channels in B, G, R order, using only built-in expressions.

    Grey bytes are tripled and the fourth (alpha) byte of each pixel is dropped, by regular
    expressions over the hex text of the buffer, so the conversion stays on the JVM.
    """
    hexed = F.hex(image["data"])
    data = (
        F.when(image["nChannels"] == 3, image["data"])
        .when(image["nChannels"] == 1, F.unhex(F.regexp_replace(hexed, "(..)", "$1$1$1")))
        .when(image["nChannels"] == 4, F.unhex(F.regexp_replace(hexed, "(......)..", "$1")))
    )
    return F.struct(
        image["origin"].alias("origin"),
        image["height"].alias("height"),
        image["width"].alias("width"),
        F.lit(3).alias("nChannels"),
        F.lit(MODE_BGR8).alias("mode"),
        data.alias("data"),
    )


def readable_bgr(photos: DataFrame) -> DataFrame:
    """Readable photos, each with a 3-channel BGR image."""
    return photos.where(is_readable(F.col("image"))).withColumn("image", to_bgr(F.col("image")))


def spread_for_python(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a task for every core at least, for per-image work in Python.

    Images whose files already give every core a task stay where they are. Fewer files, or one large
    row group, hold little data for a cluster; only then are the images dealt out anew, by ``key``.
    ``df`` must come straight from its files, as its tasks are counted before it runs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(TASKS_PER_CORE * cores, key)


# ---------------------------------------------------------------------------
# Arrow UDF plumbing
# ---------------------------------------------------------------------------

Kernel = Callable[[np.ndarray, np.ndarray], "np.ndarray | None"]


def _decode(h: int, w: int, data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), 3)


def _numbers(p: pa.Scalar) -> np.ndarray:
    """The values of an ``array<double>``; NaN for null."""
    return p.values.to_numpy(zero_copy_only=False)


def _params(params: Sequence[Column]) -> Column:
    if not params:
        return F.array().cast("array<double>")
    return F.array(*[p.cast("double") for p in params])


FLOATS = pa.list_(pa.float32())
IMAGE_FIELDS = {"origin": pa.string(), "height": pa.int32(), "width": pa.int32(), "nChannels": pa.int32(), "mode": pa.int32(), "data": pa.binary()}
TENSOR_FIELDS = {"shape": pa.list_(pa.int32()), "data": FLOATS}


def held_rows(rows: Iterable[tuple], fields: dict[str, pa.DataType]) -> Iterator[pa.StructArray]:
    """``rows`` as Arrow structs, each array with about ``HELD_BYTES`` of results or a single larger row."""

    def packed() -> pa.StructArray:
        columns = [pa.array(c, kind) for c, kind in zip(zip(*held, strict=True), fields.values(), strict=True)]
        return pa.StructArray.from_arrays(columns, list(fields))

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) if isinstance(x, bytes) else x.nbytes for x in row if isinstance(x, bytes | np.ndarray))
        if size >= HELD_BYTES:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def image_parts(images: pa.StructArray, *names: str) -> Iterator[tuple]:
    """The named fields of each image as Python values; None for all fields of a missing image."""
    columns = dict(zip((f.name for f in images.type), images.flatten(), strict=True))
    return zip(*((x.as_py() for x in columns[name]) for name in names), strict=True)


def map_images(image: Column, kernel: Kernel, params: Sequence[Column] = ()) -> Column:
    """Apply ``kernel(pixels, params)`` to every 3-channel image; the result is an image
    struct with the origin kept (null data when the kernel returns None)."""

    def result(parts: tuple, p: pa.Scalar) -> tuple:
        origin, h, w, d = parts
        out = None if d is None or h is None or w is None else kernel(_decode(h, w, d), _numbers(p))
        if out is None:
            return origin, None, None, 3, MODE_BGR8, None
        return origin, int(out.shape[0]), int(out.shape[1]), 3, MODE_BGR8, np.ascontiguousarray(out).tobytes()

    @F.arrow_udf(IMAGE_TYPE)
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for images, p in batches:
            yield from held_rows(map(result, image_parts(images, "origin", "height", "width", "data"), p), IMAGE_FIELDS)

    return run.asNondeterministic()(image, _params(params))


def map_image_values(
    image: Column, kernel: Callable[[np.ndarray, np.ndarray], np.ndarray], element: T.DataType, params=()
) -> Column:
    """Apply ``kernel`` to every image and return its flat output as ``array<element>``."""
    np_type = {T.FloatType: np.float32, T.DoubleType: np.float64, T.IntegerType: np.int32}[type(element)]
    fields = {"values": pa.list_(pa.from_numpy_dtype(np_type))}

    def result(parts: tuple, p: pa.Scalar) -> tuple:
        h, w, d = parts
        return (None if d is None or h is None else kernel(_decode(h, w, d), _numbers(p)).astype(np_type).ravel(),)

    @F.arrow_udf(T.ArrayType(element))
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for images, p in batches:
            for rows in held_rows(map(result, image_parts(images, "height", "width", "data"), p), fields):
                yield rows.field(0)

    return run.asNondeterministic()(image, _params(params))


def map_image_tensors(image: Column, kernel: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``kernel`` (image to CHW float array) and return ``struct<shape, data>``."""

    def result(parts: tuple) -> tuple:
        h, w, d = parts
        if d is None or h is None:
            return None, None
        t = kernel(_decode(h, w, d))
        return np.asarray(t.shape, dtype=np.int32), t.astype(np.float32).ravel()

    @F.arrow_udf(TENSOR_TYPE)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for images in batches:
            yield from held_rows(map(result, image_parts(images, "height", "width", "data")), TENSOR_FIELDS)

    return run.asNondeterministic()(image)


# ---------------------------------------------------------------------------
# Transforms (Column -> Column on a 3-channel BGR image)
# ---------------------------------------------------------------------------


def _k_resize(img, p):
    return px.resize_bilinear(img, int(p[0]), int(p[1]))


def _k_center_crop(img, p):
    return px.center_crop(img, int(p[0]), int(p[1]))


def _k_crop(img, p):
    return px.crop_box(img, int(p[0]), int(p[1]), int(p[2]), int(p[3]))


def _k_fill(img, p):
    return px.fill_box(img, p[0], p[1], p[2], p[3], p[4])


def _k_hflip(img, p):
    return px.hflip(img)


def _k_brightness(img, p):
    return px.brightness(img, p[0])


def _k_hue(img, p):
    return px.rotate_hue(img, p[0])


def _k_saturation(img, p):
    return px.scale_saturation(img, p[0])


def _k_channel_order(img, p):
    return px.permute_channels(img, int(p[0]))


def _k_expand(img, p):
    return px.expand(img, p[0], p[1], p[2], (p[3], p[4], p[5]))


def _k_color_jitter(img, p):
    # p: [apply_b, delta, apply_c, factor, apply_h, degrees, apply_s, factor]
    out = img
    if p[0] > 0:
        out = px.brightness(out, p[1])
    if p[2] > 0:
        out = px.contrast(out, p[3])
    if p[4] > 0:
        out = px.rotate_hue(out, p[5])
    if p[6] > 0:
        out = px.scale_saturation(out, p[7])
    return out


def resize(image: Column, out_h: Column | int, out_w: Column | int) -> Column:
    return map_images(image, _k_resize, [F.lit(out_h) if isinstance(out_h, int) else out_h,
                                         F.lit(out_w) if isinstance(out_w, int) else out_w])


def aspect_scale_size(image: Column, size: Column | int, max_size: int) -> tuple[Column, Column]:
    """Target height and width for resizing the short side to ``size``, capping the long side."""
    h, w = image["height"].cast("double"), image["width"].cast("double")
    size_c = F.lit(size) if isinstance(size, int) else size
    scale = F.least(size_c / F.least(h, w), F.lit(float(max_size)) / F.greatest(h, w))
    return F.floor(h * scale + 0.5).cast("int"), F.floor(w * scale + 0.5).cast("int")


def aspect_scale(image: Column, size: Column | int = 200, max_size: int = 3000) -> Column:
    out_h, out_w = aspect_scale_size(image, size, max_size)
    return map_images(image, _k_resize, [out_h, out_w])


def center_crop(image: Column, crop_w: int = 200, crop_h: int = 200) -> Column:
    return map_images(image, _k_center_crop, [F.lit(crop_w), F.lit(crop_h)])


def fixed_crop(image: Column, x1: float, y1: float, x2: float, y2: float, normalized: bool = False) -> Column:
    """Crop one box from every image; with ``normalized`` the corners are fractions of the
    size, floored to pixels. An empty clipped box gives null data."""
    if normalized:
        w, h = image["width"].cast("double"), image["height"].cast("double")
        box = [F.floor(F.lit(x1) * w), F.floor(F.lit(y1) * h), F.floor(F.lit(x2) * w), F.floor(F.lit(y2) * h)]
    else:
        box = [F.lit(int(x1)), F.lit(int(y1)), F.lit(int(x2)), F.lit(int(y2))]
    return map_images(image, _k_crop, box)


def random_crop(image: Column, u_x: Column, u_y: Column, crop_w: int = 200, crop_h: int = 200) -> Column:
    w = F.least(image["width"], F.lit(crop_w))
    h = F.least(image["height"], F.lit(crop_h))
    x0 = F.floor(u_x * (image["width"] - w + 1))
    y0 = F.floor(u_y * (image["height"] - h + 1))
    return map_images(image, _k_crop, [x0, y0, x0 + w, y0 + h])


def fill(image: Column, x1=0.0, y1=0.0, x2=0.5, y2=0.5, value=255) -> Column:
    return map_images(image, _k_fill, [F.lit(x1), F.lit(y1), F.lit(x2), F.lit(y2), F.lit(value)])


def hflip(image: Column) -> Column:
    return map_images(image, _k_hflip)


def brightness(image: Column, delta: Column) -> Column:
    return map_images(image, _k_brightness, [delta])


def hue(image: Column, degrees: Column) -> Column:
    return map_images(image, _k_hue, [degrees])


def saturation(image: Column, factor: Column) -> Column:
    return map_images(image, _k_saturation, [factor])


def channel_order(image: Column, permutation_index: Column) -> Column:
    return map_images(image, _k_channel_order, [permutation_index])


def expand(image: Column, ratio: Column, u_x: Column, u_y: Column,
           means_r: float = MEAN_R, means_g: float = MEAN_G, means_b: float = MEAN_B) -> Column:
    return map_images(image, _k_expand, [ratio, u_x, u_y, F.lit(means_b), F.lit(means_g), F.lit(means_r)])


def color_jitter(image: Column, draws: Sequence[Column]) -> Column:
    return map_images(image, _k_color_jitter, draws)


def _k_channel_normalize_factory(mean_bgr, std_bgr):
    def kernel(img, p):
        return px.channel_normalize(img, mean_bgr, std_bgr)

    return kernel


def channel_normalize(image: Column, mean_r=MEAN_R, mean_g=MEAN_G, mean_b=MEAN_B,
                      std_r=1.0, std_g=1.0, std_b=1.0) -> Column:
    """``array<float>`` of (byte - mean) / std per colour, in the byte order of the buffer."""
    kernel = _k_channel_normalize_factory((mean_b, mean_g, mean_r), (std_b, std_g, std_r))
    return map_image_values(image, kernel, T.FloatType())


def pixel_values(image: Column, chw: bool = True) -> Column:
    """Pixels as ``array<int>``, channel-first when ``chw`` (channels stay B, G, R)."""

    def kernel(img, p):
        return px.to_chw(img) if chw else img

    return map_image_values(image, kernel, T.IntegerType())


def pixel_shape(image: Column, chw: bool = True) -> Column:
    h, w = image["height"], image["width"]
    return F.array(F.lit(3), h, w) if chw else F.array(h, w, F.lit(3))


def _tensor(img):
    return px.to_chw(img).astype(np.float32)


def to_tensor(image: Column) -> Column:
    return map_image_tensors(image, _tensor)


def model_input(img, size=256, crop=224, mean_bgr=(MEAN_B, MEAN_G, MEAN_R)):
    """The standard model-input chain on one image, as a CHW float array."""
    out = px.resize_bilinear(img, size, size)
    out = px.center_crop(out, crop, crop)
    out = px.channel_normalize(out, mean_bgr, (1.0, 1.0, 1.0))
    return np.ascontiguousarray(np.transpose(out, (2, 0, 1)))


def preprocess_tensor(image: Column) -> Column:
    """The standard model-input chain in one UDF: resize 256, centre crop 224, subtract
    channel means, channel-first float tensor."""
    return map_image_tensors(image, model_input)


# ---------------------------------------------------------------------------
# Whole-table centring: mean image per size
# ---------------------------------------------------------------------------


#: Tasks that share the partial sums of one image size before the last addition.
SUM_TASKS = 200
#: Pixel sums that a task holds before it passes them on.
HELD_SUMS = 8_000_000
_SUMS = "height int, width int, n long, sums array<double>"


def _partial_sums(batches):
    """Sums of the images of each size, in any order; a size may come more than once."""

    def rows():
        return pd.DataFrame([(*size, n, total) for size, (n, total) in acc.items()], columns=["height", "width", "n", "sums"])

    acc: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
    held = 0
    for pdf in batches:
        for h, w, d in zip(pdf["height"], pdf["width"], pdf["data"]):
            if d is None:
                continue
            v = np.frombuffer(d, dtype=np.uint8)
            if (h, w) not in acc:
                if held > HELD_SUMS:
                    yield rows()
                    acc, held = {}, 0
                acc[h, w] = 0, np.zeros(len(v))
                held += len(v)
            n, total = acc[h, w]
            total += v
            acc[h, w] = n + 1, total
    if acc:
        yield rows()


def _add_sums(batches):
    """Adds up partial sums that come sorted by size: one row for each size."""
    size, n, total = None, 0, None
    for pdf in batches:
        for h, w, more, sums in zip(pdf["height"], pdf["width"], pdf["n"], pdf["sums"]):
            if size != (h, w):
                if size:
                    yield pd.DataFrame({"height": [size[0]], "width": [size[1]], "n": [n], "sums": [total]})
                size, n, total = (h, w), 0, 0.0
            n, total = n + more, total + sums
    if size:
        yield pd.DataFrame({"height": [size[0]], "width": [size[1]], "n": [n], "sums": [total]})


def size_mean_images(images: DataFrame, image_col: str = "image") -> DataFrame:
    """Per (height, width): the mean image, as ``array<double>`` in buffer order.

    Each partition first sums its own images per size. The partial sums of a size are added by up
    to ``SUM_TASKS`` tasks and then by one, so a size that most images have is never gathered.
    """
    sums = images.select(
        F.col(f"{image_col}.height").alias("height"),
        F.col(f"{image_col}.width").alias("width"),
        F.col(f"{image_col}.data").alias("data"),
    ).mapInPandas(_partial_sums, _SUMS)
    share = F.pmod(F.spark_partition_id(), F.lit(SUM_TASKS))
    for keys in (["height", "width", "share"], ["height", "width"]):
        dealt = sums.withColumn("share", share).repartition(*keys).sortWithinPartitions("height", "width")
        sums = dealt.drop("share").mapInPandas(_add_sums, _SUMS)
    return sums.select("height", "width", F.transform("sums", lambda x: x / F.col("n")).alias("mean_image"))


def subtract_mean_image(image: Column, mean_image: Column) -> Column:
    """``array<double>``: bytes minus the mean image at the same positions."""

    def result(parts: tuple, mean: pa.Scalar) -> tuple:
        if parts[0] is None or not mean.is_valid:
            return (None,)
        v = np.frombuffer(parts[0], dtype=np.uint8).astype(np.float64)
        mm = _numbers(mean)
        if mm.shape != v.shape:
            raise ValueError("mean image size does not match the image")
        return (v - mm,)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for images, means in batches:
            for rows in held_rows(map(result, image_parts(images, "data"), means), {"values": pa.list_(pa.float64())}):
                yield rows.field(0)

    return run.asNondeterministic()(image, mean_image)
