"""Decoding PNG bytes to pixel arrays inside Python tasks.

Pillow is used when it is installed. Otherwise a small decoder checks the signature, every
chunk's CRC, the header and the end chunk, inflates the image data and reverses
the per-row filters. Anything that fails a check is reported as undecodable.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np

try:
    from PIL import Image
except ImportError:
    Image = None

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


# Passes of an interlaced image: first row, first column, row step, column step.
PASSES = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))


def _average(line: bytearray, above: bytes, bpp: int) -> None:
    for i in range(len(line)):
        left = line[i - bpp] if i >= bpp else 0
        line[i] = line[i] + (left + above[i] >> 1) & 0xFF


def _paeth(line: bytearray, above: bytes, bpp: int) -> None:
    for i in range(len(line)):
        left, corner = (line[i - bpp], above[i - bpp]) if i >= bpp else (0, 0)
        up = above[i]
        by_left, by_up, by_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = left if by_left <= by_up and by_left <= by_corner else up if by_up <= by_corner else corner
        line[i] = line[i] + nearest & 0xFF


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    """The bytes of each row without its filter. Rows that depend on one neighbour are restored as a whole."""
    data = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    above = np.zeros(stride, dtype=np.uint8)
    for row, (kind, line) in enumerate(zip(data[:, 0], data[:, 1:])):
        if kind == 0:
            out[row] = line
        elif kind == 1:
            lanes = np.pad(line, (0, -stride % bpp)).reshape(-1, bpp)
            out[row] = np.cumsum(lanes, axis=0, dtype=np.uint8).reshape(-1)[:stride]
        elif kind == 2:
            out[row] = line + above
        elif kind in (3, 4):
            restored = bytearray(line.tobytes())
            (_average if kind == 3 else _paeth)(restored, above.tobytes(), bpp)
            out[row] = np.frombuffer(restored, dtype=np.uint8)
        else:
            raise ValueError("bad filter type")
        above = out[row]
    return out


def _samples(raw: bytes, height: int, width: int, samples: int, depth: int) -> np.ndarray:
    """The 8-bit samples (height, width, samples) of an image or of one pass; smaller depths keep their values."""
    bits = samples * depth
    rows = _unfilter(raw, height, (width * bits + 7) // 8, max(1, bits // 8))
    if depth == 16:
        return rows.reshape(height, width, samples, 2)[..., 0]
    if depth == 8:
        return rows.reshape(height, width, samples)
    cells = np.unpackbits(rows, axis=1).reshape(height, -1, depth)[:, :width]
    return (cells @ (1 << np.arange(depth)[::-1])).astype(np.uint8)[:, :, None]


def _decode_builtin(blob: bytes):
    if len(blob) < 8 or blob[:8] != SIGNATURE:
        return None
    pos, header, idat, palette, trns, ended = 8, None, [], None, None, False
    while pos + 8 <= len(blob):
        length, ctype = struct.unpack(">I4s", blob[pos:pos + 8])
        end = pos + 12 + length
        if end > len(blob):
            return None
        body = blob[pos + 8:pos + 8 + length]
        crc = struct.unpack(">I", blob[pos + 8 + length:end])[0]
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            return None
        if header is None and ctype != b"IHDR":
            return None
        if ctype == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"tRNS":
            trns = body
        elif ctype == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not ended or not idat:
        return None
    width, height, depth, ctype, comp, filt, interlace = header
    if width == 0 or height == 0 or comp != 0 or filt != 0 or interlace > 1 or ctype not in SAMPLES:
        return None
    samples = SAMPLES[ctype]
    if depth not in (1, 2, 4, 8, 16) or (depth < 8 and ctype not in (0, 3)) or (depth == 16 and ctype == 3):
        return None
    raw, at = zlib.decompress(b"".join(idat)), 0
    px = np.zeros((height, width, samples), dtype=np.uint8)
    for row, column, down, right in PASSES if interlace else ((0, 0, 1, 1),):
        part = px[row::down, column::right]
        if part.size:
            size = part.shape[0] * ((part.shape[1] * samples * depth + 7) // 8 + 1)
            part[:] = _samples(raw[at:at + size], *part.shape[:2], samples, depth)
            at += size
    if at != len(raw):
        return None
    if ctype == 0 and depth < 8:
        px *= 255 // ((1 << depth) - 1)
    if ctype == 3:
        if palette is None:
            return None
        idx = px[:, :, 0].astype(np.int64)
        if idx.max(initial=0) >= len(palette):
            return None
        rgb = palette[idx]
        if trns:
            alpha = np.full(len(palette), 255, dtype=np.uint8)
            alpha[: len(trns)] = np.frombuffer(trns, dtype=np.uint8)[: len(palette)]
            return np.dstack([rgb, alpha[idx]])
        return rgb
    return px


def decode_png(blob: bytes | None):
    """Pixels as a (height, width, channels) uint8 array, or None if not a complete PNG."""
    if not blob:
        return None
    if Image is not None:
        try:
            with Image.open(io.BytesIO(blob)) as im:
                if im.format != "PNG":
                    return None
                im.load()
                if im.mode in ("P", "PA"):
                    im = im.convert("RGBA" if "transparency" in im.info or im.mode == "PA" else "RGB")
                arr = np.asarray(im)
            if arr.dtype != np.uint8:
                arr = (arr >> 8).astype(np.uint8) if arr.dtype == np.uint16 else arr.astype(np.uint8)
            return arr[:, :, None] if arr.ndim == 2 else arr
        except Exception:
            return None
    try:
        return _decode_builtin(blob)
    except (ValueError, zlib.error, struct.error):
        return None


def to_rgb(px: np.ndarray) -> np.ndarray:
    """Grey g → (g, g, g); alpha is dropped without blending."""
    ch = px.shape[2]
    if ch in (1, 2):
        return np.repeat(px[:, :, :1], 3, axis=2)
    return px[:, :, :3]


@lru_cache(256)
def _nearest(length: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The source pixel of an axis that each output pixel copies; the different ones among them, and where each output pixel's stands there."""
    copied = np.minimum(((np.arange(size) + 0.5) * length / size).astype(np.int64), length - 1)
    return copied, *np.unique(copied, return_inverse=True)


def resize_nearest(px: np.ndarray, size: int, prepare: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Nearest-neighbour resize: output (r, c) copies source (⌊(r+½)·H/size⌋, ⌊(c+½)·W/size⌋).

    ``prepare`` changes (rows, columns, channels) pixels one by one. Rows that the output repeats are prepared once.
    """
    _, rows, repeated = _nearest(px.shape[0], size)
    part = px.take(rows, axis=0).take(_nearest(px.shape[1], size)[0], axis=1)
    return (prepare(part) if prepare else part).take(repeated, axis=0)


@lru_cache(256)
def _bilinear_weights(length: int, size: int) -> np.ndarray:
    """(size, length): how much each source pixel of an axis counts for each output pixel."""
    spread = max(1.0, length / size)
    centres = (np.arange(size) + 0.5) * length / size
    weights = np.maximum(0, 1 - np.abs(np.arange(length) + 0.5 - centres[:, None]) / spread)
    return weights / weights.sum(axis=1, keepdims=True)


def resize_bilinear(rgb: np.ndarray, size: int) -> np.ndarray:
    """Antialiased bilinear resize: when shrinking, each output pixel averages all the source pixels it covers."""
    h, w = rgb.shape[:2]
    return np.einsum("yh,hwc,xw->yxc", _bilinear_weights(h, size), rgb.astype(float), _bilinear_weights(w, size), optimize=True)
