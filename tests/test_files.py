import os
import struct
import zlib
from orchard.sources.files import read_images, read_ratings, read_series_csv, with_origin


def _png(path, pixels_rgb, width, height):
    # A tiny made-up RGB image written as an uncompressed-filter PNG.
    raw = b"".join(b"\x00" + bytes(v for px in pixels_rgb[r * width:(r + 1) * width] for v in px) for r in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n")
        f.write(chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)))
        f.write(chunk(b"IDAT", zlib.compress(raw)))
        f.write(chunk(b"IEND", b""))


def test_image_reader_gives_bgr_and_drops_bad_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "imgs")
    os.makedirs(folder)
    _png(os.path.join(folder, "a.png"), [(1, 2, 3), (4, 5, 6)], 2, 1)
    with open(os.path.join(folder, "bad.jpg"), "w") as f:
        f.write("not an image")  # made-up corrupt file for the test
    rows = read_images(spark, folder).collect()
    assert len(rows) == 1 and rows[0].image.mode == 16 and rows[0].image.data == bytes([3, 2, 1, 6, 5, 4])
    kept = read_images(spark, folder, drop_invalid=False).collect()
    assert sorted(r.image.height for r in kept) == [-1, 1]
    assert with_origin(read_images(spark, folder)).first().origin.endswith("a.png")


def test_csv_readers(spark, scratch_dir):
    series = os.path.join(scratch_dir, "series.csv")
    with open(series, "w") as f:
        f.write("timestamp,value\n2024-01-01 00:00:00,5\n2024-01-01 00:30:00,oops\n")
    rows = read_series_csv(spark, series).collect()
    assert [(r.timestamp, r.value) for r in rows] == [("2024-01-01 00:00:00", 5), ("2024-01-01 00:30:00", None)]
    ratings = os.path.join(scratch_dir, "ratings.dat")
    with open(ratings, "w") as f:
        f.write("1::10::5\n2::11::3\n")
    got = [(r.user_id, r.item_id, r.rating) for r in read_ratings(spark, ratings).collect()]
    assert got == [(1, 10, 5), (2, 11, 3)]
