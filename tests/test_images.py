"""Image decoding, resizing and channel preparation on PNGs written by the test."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from layerlens.sources.png import decode_png, resize_bilinear, resize_nearest


def png(pixels: np.ndarray, filter_type: int = 0) -> bytes:
    """Encode an (h, w, c) uint8 array as a PNG (grey, grey+alpha, RGB or RGBA)."""
    h, w, c = pixels.shape
    ctype = {1: 0, 2: 4, 3: 2, 4: 6}[c]

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    rows = []
    prev = np.zeros(w * c, dtype=np.int32)
    for r in range(h):
        line = pixels[r].reshape(-1).astype(np.int32)
        if filter_type == 1:
            enc = line.copy()
            enc[c:] = (line[c:] - line[:-c]) & 0xFF
        elif filter_type == 2:
            enc = (line - prev) & 0xFF
        else:
            enc = line
        rows.append(bytes([filter_type]) + bytes(enc.astype(np.uint8)))
        prev = line
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(b"".join(rows))) + chunk(b"IEND", b""))


@pytest.fixture()
def files(spark):
    rng = np.random.default_rng(0)
    grey = rng.integers(0, 256, size=(16, 16, 1), dtype=np.uint8)
    rgb = rng.integers(0, 256, size=(16, 24, 3), dtype=np.uint8)
    rgba = rng.integers(0, 256, size=(5, 7, 4), dtype=np.uint8)
    good = png(grey, 1)
    rows = [
        ("images_001/a.png", good),
        ("images_002/b.png", png(rgb, 2)),
        ("images_003/c.png", png(rgba)),
        ("images_013/a.png", good),
        ("images_004/truncated.png", good[: len(good) // 2]),
        ("images_004/empty.png", b""),
        ("images_004/text.png", b"not an image at all"),
    ]
    df = spark.createDataFrame(rows, "path string, content binary")
    return df, {"a.png": grey, "b.png": rgb, "c.png": rgba}


def nearest(src: np.ndarray, size: int) -> np.ndarray:
    h, w = src.shape[:2]
    rgb = np.repeat(src[:, :, :1], 3, axis=2) if src.shape[2] in (1, 2) else src[:, :, :3]
    out = np.zeros((size, size, 3), dtype=np.int64)
    for r in range(size):
        for c in range(size):
            out[r, c] = rgb[int((r + 0.5) * h / size), int((c + 0.5) * w / size)]
    return out


def test_repeated_rows_are_prepared_once():
    seen = []
    px = np.arange(6, dtype=np.uint8).reshape(3, 2, 1)
    made = resize_nearest(px, 6, lambda part: seen.append(len(part)) or part * 2)
    assert seen == [3] and np.array_equal(made[:, :, 0], np.repeat(np.repeat(px[:, :, 0] * 2, 2, axis=0), 3, axis=1))


def plain_maps(network, tensor):
    """The network's last maps for one image, cell by cell."""
    x = tensor.astype(float)
    for weights, bias in network.layers:
        side = weights.shape[2]
        x = np.array([[[max(0.0, float((x[:, r:r + side, c:c + side] * w).sum() + b)) for c in range(0, x.shape[2], side)]
                       for r in range(0, x.shape[1], side)] for w, b in zip(weights, bias)])
    return x


def interlaced(pixels: np.ndarray) -> bytes:
    """An 8-bit grey image as an interlaced PNG: seven passes, each coarser or finer part of the rows after another."""
    starts = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]
    parts = [pixels[r::down, c::right, 0] for r, c, down, right in starts]
    body = b"".join(b"\0" + bytes(row) for part in parts if part.size for row in part)
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    header = struct.pack(">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, 0, 0, 0, 1)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(body)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("shape", [(16, 16), (5, 7), (1, 3), (2, 1)])
def test_interlaced_files_decode(shape):
    pixels = np.random.default_rng(5).integers(0, 256, size=(*shape, 1), dtype=np.uint8)
    assert np.array_equal(decode_png(interlaced(pixels)), pixels)


@pytest.mark.parametrize("kind", [3, 4])
@pytest.mark.parametrize("channels", [1, 3])
def test_rows_filtered_by_two_neighbours_decode(kind, channels):
    pixels = np.random.default_rng(6).integers(0, 256, size=(6, 9, channels), dtype=np.uint8)
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left, up, corner = padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]
    if kind == 3:
        guess = (left + up) // 2
    else:
        nearness = np.abs(np.stack([left, up, corner]) - (left + up - corner))
        guess = np.choose(nearness.argmin(axis=0), [left, up, corner])
    filtered = ((pixels - guess) % 256).astype(np.uint8)
    plain = png(filtered)
    rows = b"".join(bytes([kind]) + bytes(row.reshape(-1)) for row in filtered)
    at = plain.index(b"IDAT")
    body = zlib.compress(rows)
    data = struct.pack(">I", len(body)) + b"IDAT" + body + struct.pack(">I", zlib.crc32(b"IDAT" + body))
    assert np.array_equal(decode_png(plain[:at - 4] + data + plain[-12:]), pixels)


def test_bilinear_weights_by_hand():
    assert np.allclose(resize_bilinear(np.full((5, 3, 3), 7.0), 4), 7.0)
    ramp = np.repeat(np.arange(4.0)[None, :, None], 4, axis=0).repeat(3, axis=2)
    # Shrinking 4 to 2: centres at 1 and 3, each source pixel weighs 1 - distance / 2.
    assert np.allclose(resize_bilinear(ramp, 2)[0, :, 0], [(0.75 * 0 + 0.75 * 1 + 0.25 * 2) / 1.75, (0.25 * 1 + 0.75 * 2 + 0.75 * 3) / 1.75])
