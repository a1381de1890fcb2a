"""Photo tables: catalogue, labels from paths, sampling and the image transforms.

Every job reads ``photos`` (Spark's image struct per photo), keeps readable images as three
8-bit BGR channels, and returns one row per photo. Random transforms draw their parameters
from ``uniform(seed, photo_id, step, draw)``: the same seed gives the same output whatever
the partitioning, and a retried task redraws the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.keyed_random import uniform
from orchard.functions.labels import file_name, keyword_label, pet_file_name, pet_label
from orchard.operators import image_steps as steps
from orchard.operators import images as im
from orchard.operators.networks import Network, cell_means, network_output
from orchard.session import fresh_path
from orchard.sources.tables import TABLE_SCHEMAS, read_table

DEFAULT_SEED = 1
SCENES_PATH = "/data/scenes/"
SAMPLES_PATH = "/data/samples/"


def photo_catalog(photos: DataFrame) -> DataFrame:
    img = F.col("image")
    return photos.select(
        "photo_id",
        img["origin"].alias("origin"),
        file_name(img["origin"]).alias("file_name"),
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["nChannels"].alias("n_channels"),
        F.length(img["data"]).cast("int").alias("byte_length"),
        im.is_readable(img).alias("readable"),
    )


def pet_labels(photos: DataFrame) -> DataFrame:
    origin = F.col("image.origin")
    return photos.select("photo_id", origin.alias("origin"), pet_file_name(origin).alias("name")).withColumn(
        "label", pet_label(F.col("name"))
    )


def scene_labels(photos: DataFrame) -> DataFrame:
    origin = F.col("image.origin")
    return photos.where(origin.contains(SCENES_PATH)).select(
        "photo_id", origin.alias("origin"), keyword_label(origin).alias("label")
    )


def scene_class_distribution(photos: DataFrame) -> DataFrame:
    readable = photos.where(im.is_readable(F.col("image")))
    return scene_labels(readable).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def sample_photos(photos: DataFrame, fraction: float = 0.4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep a photo when u(seed, photo_id) < fraction: repeatable, and nested in fraction."""
    return photos.where(uniform(seed, "photo_id") < F.lit(fraction))


def split_pictures(bgr: DataFrame, holdout: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Deal photos to ``train`` and ``holdout`` so that copies of a picture stay together.

    Photos with the same size and bytes show the same picture, whatever their paths. Its side is
    drawn from its size and the SHA-256 of its bytes, so other photos never change it. ``picture_id``
    is the smallest ``photo_id`` among the copies. Only ids and digests are shuffled.
    """
    picture = ["height", "width", "digest"]
    photos = bgr.select("photo_id", "image.height", "image.width", F.sha2("image.data", 256).alias("digest"))
    groups = photos.groupBy(*picture).agg(F.min("photo_id").alias("picture_id"), F.count(F.lit(1)).alias("copies"))
    side = F.when(uniform(seed, *picture) < F.lit(holdout), "holdout").otherwise("train")
    return photos.join(groups, picture).select("photo_id", "picture_id", "copies", side.alias("split"))


def with_image(df: DataFrame, image: Column) -> DataFrame:
    """Replace the image and expose its size; rows whose transform gave no pixels are dropped."""
    out = df.withColumn("image", image).where(F.col("image.data").isNotNull())
    return out.select("photo_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"), "image")


def draw(seed: int, step: str, index: int = 0) -> Column:
    return uniform(seed, "photo_id", F.lit(step), F.lit(index))


def uniform_between(seed: int, step: str, low: float, high: float, index: int = 0) -> Column:
    return F.lit(low) + draw(seed, step, index) * F.lit(high - low)


# Transforms over a readable BGR table ------------------------------------------------


def resized(bgr: DataFrame, out_h: int = 300, out_w: int = 300) -> DataFrame:
    return with_image(bgr, im.resize(F.col("image"), out_h, out_w))


def center_cropped(bgr: DataFrame, crop_w: int = 200, crop_h: int = 200) -> DataFrame:
    return with_image(bgr, im.center_crop(F.col("image"), crop_w, crop_h))


def fixed_cropped(bgr: DataFrame, x1=0.0, y1=0.0, x2=200.0, y2=200.0, normalized=False) -> DataFrame:
    return with_image(bgr, im.fixed_crop(F.col("image"), x1, y1, x2, y2, normalized))


def filled(bgr: DataFrame, x1=0.0, y1=0.0, x2=0.5, y2=0.5, value=255) -> DataFrame:
    return with_image(bgr, im.fill(F.col("image"), x1, y1, x2, y2, value))


def flipped(bgr: DataFrame) -> DataFrame:
    return with_image(bgr, im.hflip(F.col("image")))


def aspect_scaled(bgr: DataFrame, size: int = 200, max_size: int = 3000) -> DataFrame:
    return with_image(bgr, im.aspect_scale(F.col("image"), size, max_size))


def brightened(bgr: DataFrame, low=0.0, high=32.0, seed=DEFAULT_SEED) -> DataFrame:
    return with_image(bgr, im.brightness(F.col("image"), uniform_between(seed, "brightness", low, high)))


def hue_rotated(bgr: DataFrame, low=-18.0, high=18.0, seed=DEFAULT_SEED) -> DataFrame:
    return with_image(bgr, im.hue(F.col("image"), uniform_between(seed, "hue", low, high)))


def saturated(bgr: DataFrame, low=10.0, high=20.0, seed=DEFAULT_SEED) -> DataFrame:
    return with_image(bgr, im.saturation(F.col("image"), uniform_between(seed, "saturation", low, high)))


def channel_shuffled(bgr: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    index = F.floor(draw(seed, "channel_order") * 6)
    return with_image(bgr, im.channel_order(F.col("image"), index))


def color_jittered(bgr: DataFrame, seed=DEFAULT_SEED) -> DataFrame:
    """Brightness +-32, contrast x0.5..1.5, hue +-18 degrees and saturation x0.5..1.5,
    each applied with probability 0.5, in that order."""
    draws = [
        (draw(seed, "jitter", 0) < 0.5).cast("double"),
        uniform_between(seed, "jitter", -32.0, 32.0, 1),
        (draw(seed, "jitter", 2) < 0.5).cast("double"),
        uniform_between(seed, "jitter", 0.5, 1.5, 3),
        (draw(seed, "jitter", 4) < 0.5).cast("double"),
        uniform_between(seed, "jitter", -18.0, 18.0, 5),
        (draw(seed, "jitter", 6) < 0.5).cast("double"),
        uniform_between(seed, "jitter", 0.5, 1.5, 7),
    ]
    return with_image(bgr, im.color_jitter(F.col("image"), draws))


def random_aspect_scaled(bgr: DataFrame, sizes=(100, 300), max_size=3000, seed=DEFAULT_SEED) -> DataFrame:
    choice = F.element_at(
        F.array(*[F.lit(int(s)) for s in sizes]),
        (F.floor(draw(seed, "random_aspect_scale") * len(sizes)) + 1).cast("int"),
    )
    return with_image(bgr, im.aspect_scale(F.col("image"), choice, max_size))


def random_cropped(bgr: DataFrame, crop_w=200, crop_h=200, seed=DEFAULT_SEED) -> DataFrame:
    return with_image(
        bgr, im.random_crop(F.col("image"), draw(seed, "random_crop", 0), draw(seed, "random_crop", 1), crop_w, crop_h)
    )


def expanded(bgr: DataFrame, means_r=123.0, means_g=117.0, means_b=104.0, max_expand_ratio=2.0,
             seed=DEFAULT_SEED) -> DataFrame:
    ratio = uniform_between(seed, "expand", 1.0, max_expand_ratio, 0)
    return with_image(
        bgr,
        im.expand(F.col("image"), ratio, draw(seed, "expand", 1), draw(seed, "expand", 2), means_r, means_g, means_b),
    )


def channel_normalized(bgr: DataFrame) -> DataFrame:
    image = F.col("image")
    return bgr.select("photo_id", image.height.alias("height"), image.width.alias("width"), im.channel_normalize(image).alias("pixels"))


def pixel_normalized(bgr: DataFrame) -> DataFrame:
    means = im.size_mean_images(bgr)
    joined = bgr.withColumn("height", F.col("image.height")).withColumn("width", F.col("image.width")).join(
        means, ["height", "width"]
    )
    return joined.select("photo_id", "height", "width", im.subtract_mean_image(F.col("image"), F.col("mean_image")).alias("pixels"))


def stepped(bgr: DataFrame, chain: Sequence[steps.ImageStep | Callable]) -> DataFrame:
    """The images after a chain of steps, the user's own functions among them."""
    return with_image(bgr, steps.chain(F.col("image"), chain))


def network_features(bgr: DataFrame, network: Callable[[], Network], layer: str) -> DataFrame:
    """The output of one layer of a network that the user supplies, with its shape, for each image."""
    output = bgr.select("photo_id", network_output(F.col("image"), network, layer).alias("t"))
    return output.select("photo_id", F.lit(layer).alias("layer"), "t.shape", "t.data")


AUGMENTATIONS = {
    "brightness": brightened,
    "hue": hue_rotated,
    "saturation": saturated,
    "channel_order": channel_shuffled,
    "color_jitter": color_jittered,
    "resize": resized,
    "aspect_scale": aspect_scaled,
    "random_aspect_scale": random_aspect_scaled,
    "center_crop": center_cropped,
    "random_crop": random_cropped,
    "fixed_crop": fixed_cropped,
    "fill": filled,
    "expand": expanded,
    "hflip": flipped,
    "channel_normalize": channel_normalized,
    "pixel_normalize": pixel_normalized,
}


def augmentation_batch(bgr: DataFrame) -> DataFrame:
    """The images after each of the transforms, tagged by ``transform``. The two that normalise
    give fractions, in ``pixels``; the others give an ``image``."""
    parts = [f(bgr).withColumn("transform", F.lit(name)) for name, f in AUGMENTATIONS.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_image_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def read_image_table(spark: SparkSession, path: str) -> DataFrame:
    schema = f"photo_id bigint, height int, width int, image {TABLE_SCHEMAS['photos'].split('image ', 1)[1]}"
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------------------
# Jobs of (spark, base_dir)
# ---------------------------------------------------------------------------


def _photos(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "photos")


def _bgr(spark: SparkSession, base_dir: str) -> DataFrame:
    return im.spread_for_python(im.readable_bgr(_photos(spark, base_dir)), "photo_id")


def photo_catalog_job(spark, base_dir):
    return photo_catalog(_photos(spark, base_dir))


def photos_to_bgr_job(spark, base_dir):
    return _bgr(spark, base_dir).select("photo_id", "image")


def pet_labels_job(spark, base_dir):
    return pet_labels(_photos(spark, base_dir))


def scene_labels_job(spark, base_dir):
    return scene_labels(_photos(spark, base_dir))


def scene_class_distribution_job(spark, base_dir):
    return scene_class_distribution(_photos(spark, base_dir))


def photo_sample_job(spark, base_dir):
    return sample_photos(_photos(spark, base_dir)).select("photo_id", F.col("image.origin").alias("origin"))


def image_pixel_arrays_job(spark, base_dir):
    bgr = _bgr(spark, base_dir)
    return bgr.select("photo_id", im.pixel_shape(F.col("image")).alias("shape"), im.pixel_values(F.col("image")).alias("pixels"))


def image_resize_job(spark, base_dir):
    return resized(_bgr(spark, base_dir))


def image_center_crop_job(spark, base_dir):
    return center_cropped(_bgr(spark, base_dir))


def image_fixed_crop_job(spark, base_dir):
    return fixed_cropped(_bgr(spark, base_dir))


def image_fill_job(spark, base_dir):
    return filled(_bgr(spark, base_dir))


def image_hflip_job(spark, base_dir):
    return flipped(_bgr(spark, base_dir))


def image_aspect_scale_job(spark, base_dir):
    return aspect_scaled(_bgr(spark, base_dir))


def image_channel_normalize_job(spark, base_dir):
    return channel_normalized(_bgr(spark, base_dir))


def image_pixel_normalize_job(spark, base_dir):
    return pixel_normalized(_bgr(spark, base_dir))


def image_to_tensor_job(spark, base_dir):
    t = _bgr(spark, base_dir).select("photo_id", im.to_tensor(F.col("image")).alias("t"))
    return t.select("photo_id", F.col("t.shape").alias("shape"), F.col("t.data").alias("data"))


def image_preprocess_tensors_job(spark, base_dir):
    t = _bgr(spark, base_dir).select("photo_id", im.preprocess_tensor(F.col("image")).alias("t"))
    return t.select("photo_id", F.col("t.shape").alias("shape"), F.col("t.data").alias("data"))


def write_image_table_job(spark, base_dir):
    """Flip the images, store them in a new folder and read the stored table back."""
    path = fresh_path(spark, "image-table")
    write_image_table(flipped(_bgr(spark, base_dir)), path)
    return read_image_table(spark, path)


def image_brightness_job(spark, base_dir):
    return brightened(_bgr(spark, base_dir))


def image_hue_job(spark, base_dir):
    return hue_rotated(_bgr(spark, base_dir))


def image_saturation_job(spark, base_dir):
    return saturated(_bgr(spark, base_dir))


def image_channel_order_job(spark, base_dir):
    return channel_shuffled(_bgr(spark, base_dir))


def image_color_jitter_job(spark, base_dir):
    return color_jittered(_bgr(spark, base_dir))


def image_random_aspect_scale_job(spark, base_dir):
    return random_aspect_scaled(_bgr(spark, base_dir))


def image_random_crop_job(spark, base_dir):
    return random_cropped(_bgr(spark, base_dir))


def image_expand_job(spark, base_dir):
    return expanded(_bgr(spark, base_dir))


def image_augmentation_batch_job(spark, base_dir):
    """Read the image set, apply every transform, store all results partitioned by
    transform, and return the stored table."""
    path = fresh_path(spark, "augmented")
    augmentation_batch(_bgr(spark, base_dir)).write.partitionBy("transform").parquet(path)
    return spark.read.parquet(path)


def inverted(pixels: np.ndarray) -> np.ndarray:
    return 255 - pixels


def image_step_chain_job(spark, base_dir, chain=(steps.fill(), steps.hflip(), inverted)):
    """Cover a corner, mirror and invert every image, or apply any other ``chain``."""
    return stepped(_bgr(spark, base_dir), chain)


def supplied_model_features_job(spark, base_dir, network=cell_means, layer="pool"):
    """Mean colours of 7 x 7 cells of each photo, or any layer of another ``network``."""
    return network_features(_bgr(spark, base_dir), network, layer)


def leak_free_photo_split_job(spark, base_dir):
    """Training and holdout photos without a picture that is in both."""
    return split_pictures(im.readable_bgr(_photos(spark, base_dir)))
