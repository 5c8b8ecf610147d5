"""Mapbox Vector Tile (version 2) encoding and decoding of one tile.

Per-tile helpers used inside Arrow/pandas tasks: quantised integer coordinates in,
protobuf bytes out.  Wire format (vector tile specification 2.1):

* Tile: ``layers`` = field 3.
* Layer: ``name`` 1, ``features`` 2, ``keys`` 3, ``values`` 4, ``extent`` 5, ``version`` 15.
* Feature: ``tags`` 2 (packed), ``type`` 3 (1 point, 2 line, 3 polygon), ``geometry`` 4 (packed).
* Value: ``string_value`` 1, ``double_value`` 3, ``sint_value`` 6, ``bool_value`` 7.
* Geometry commands are ``id | count << 3`` with MoveTo 1, LineTo 2, ClosePath 7,
  followed by zigzag-encoded coordinate deltas.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence

POINT, LINESTRING, POLYGON = 1, 2, 3
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7
DEFAULT_EXTENT = 4096


# --------------------------------------------------------------------------- protobuf


def _long_varint(v: int) -> bytes:
    out = bytearray()
    v &= (1 << 64) - 1
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


# nearly all numbers of a tile are small
_SHORT = [_long_varint(v) for v in range(1 << 14)]


def _varint(v: int) -> bytes:
    return _SHORT[v] if 0 <= v < 1 << 14 else _long_varint(v)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _len_field(field: int, payload: bytes) -> bytes:
    return _key(field, 2) + _varint(len(payload)) + payload


def _packed(field: int, values: Iterable[int]) -> bytes:
    return _len_field(field, b"".join([_SHORT[v] if 0 <= v < 1 << 14 else _long_varint(v) for v in values]))


def zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def unzigzag(n: int) -> int:
    return (n >> 1) ^ -(n & 1)


# --------------------------------------------------------------------------- geometry


def _command(cid: int, count: int) -> int:
    return (cid & 0x7) | (count << 3)


def clean_ring(ring: Sequence[Sequence[int]]) -> list[tuple[int, int]]:
    """Drop repeated consecutive vertices and the closing vertex of a quantised ring."""
    pts: list[tuple[int, int]] = []
    for x, y in ring:
        p = (int(x), int(y))
        if not pts or pts[-1] != p:
            pts.append(p)
    while len(pts) > 1 and pts[0] == pts[-1]:
        pts.pop()
    return pts


def signed_area2(pts: Sequence[tuple[int, int]]) -> int:
    """Twice the signed area by the surveyor's formula, in tile coordinates (y down)."""
    return sum([x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(pts, [*pts[1:], *pts[:1]], strict=True)])


def polygon_geometry(rings: Sequence[Sequence[Sequence[int]]], cursor: list[int] | None = None) -> list[int]:
    """Commands of one polygon: the shell wound to positive area, holes to negative.

    Rings that collapse (fewer than three distinct points or no area) are dropped;
    a collapsed shell drops the whole polygon.  ``cursor`` carries the pen position
    across the parts of a multi-polygon.
    """
    cur = cursor if cursor is not None else [0, 0]
    out: list[int] = []
    for k, ring in enumerate(rings):
        pts = clean_ring(ring)
        area = signed_area2(pts) if len(pts) >= 3 else 0
        if area == 0:
            if k == 0:
                return []
            continue
        if (k == 0 and area < 0) or (k > 0 and area > 0):
            pts = [pts[0]] + pts[:0:-1]
        x, y = pts[0]
        out += [_command(MOVE_TO, 1), zigzag(x - cur[0]), zigzag(y - cur[1])]
        cur[0], cur[1] = x, y
        out.append(_command(LINE_TO, len(pts) - 1))
        for x, y in pts[1:]:
            out += [zigzag(x - cur[0]), zigzag(y - cur[1])]
            cur[0], cur[1] = x, y
        out.append(_command(CLOSE_PATH, 1))
    return out


def multipolygon_geometry(polygons) -> list[int]:
    """Commands of several polygons in one feature."""
    cur = [0, 0]
    out: list[int] = []
    for rings in polygons:
        out += polygon_geometry(rings, cur)
    return out


def line_geometry(paths: Sequence[Sequence[Sequence[int]]]) -> list[int]:
    out: list[int] = []
    cx = cy = 0
    for path in paths:
        pts: list[tuple[int, int]] = []
        for x, y in path:
            p = (int(x), int(y))
            if not pts or pts[-1] != p:
                pts.append(p)
        if len(pts) < 2:
            continue
        x, y = pts[0]
        out += [_command(MOVE_TO, 1), zigzag(x - cx), zigzag(y - cy)]
        cx, cy = x, y
        out.append(_command(LINE_TO, len(pts) - 1))
        for x, y in pts[1:]:
            out += [zigzag(x - cx), zigzag(y - cy)]
            cx, cy = x, y
    return out


def point_geometry(points: Sequence[Sequence[int]]) -> list[int]:
    if not points:
        return []
    out = [_command(MOVE_TO, len(points))]
    cx = cy = 0
    for x, y in points:
        x, y = int(x), int(y)
        out += [zigzag(x - cx), zigzag(y - cy)]
        cx, cy = x, y
    return out


# --------------------------------------------------------------------------- layers


def _value(v) -> bytes:
    if isinstance(v, bool):
        return _key(7, 0) + _varint(int(v))
    if isinstance(v, int):
        return _key(6, 0) + _varint(zigzag(v))
    if isinstance(v, float):
        return _key(3, 1) + struct.pack("<d", v)
    return _len_field(1, str(v).encode("utf-8"))


class LayerBuilder:
    """Accumulates features of one layer; keys and values are shared per layer."""

    def __init__(self, name: str, extent: int = DEFAULT_EXTENT):
        self.name = name
        self.extent = extent
        self.keys: dict[str, int] = {}
        self.values: dict[tuple[type, object], int] = {}
        self.features: list[bytes] = []

    def add(self, geom_type: int, geometry: list[int], attributes: dict) -> bool:
        """Add a feature; one whose geometry is empty is skipped (returns False)."""
        if not geometry:
            return False
        tags: list[int] = []
        for k, v in attributes.items():
            if v is None:
                continue
            ki = self.keys.setdefault(k, len(self.keys))
            vk = (type(v), v)
            vi = self.values.setdefault(vk, len(self.values))
            tags += [ki, vi]
        body = b""
        if tags:
            body += _packed(2, tags)
        body += _key(3, 0) + _varint(geom_type)
        body += _packed(4, geometry)
        self.features.append(body)
        return True

    def encode(self) -> bytes:
        parts = [_len_field(1, self.name.encode("utf-8"))]
        parts += [_len_field(2, f) for f in self.features]
        parts += [_len_field(3, k.encode("utf-8")) for k in self.keys]
        parts += [_len_field(4, _value(v)) for _, v in self.values]
        parts += [_key(5, 0), _varint(self.extent), _key(15, 0), _varint(2)]
        return b"".join(parts)


def encode_tile(layers: Iterable[LayerBuilder]) -> bytes:
    return b"".join(_len_field(3, layer.encode()) for layer in layers if layer.features)


# --------------------------------------------------------------------------- decoding


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 0:
            v, pos = _read_varint(buf, pos)
        elif wire == 1:
            v = buf[pos : pos + 8]
            pos += 8
        elif wire == 2:
            n, pos = _read_varint(buf, pos)
            v = buf[pos : pos + n]
            pos += n
        elif wire == 5:
            v = buf[pos : pos + 4]
            pos += 4
        else:
            raise ValueError(f"unsupported wire type {wire}")
        yield field, wire, v


def _unpack(buf: bytes) -> list[int]:
    out, pos = [], 0
    while pos < len(buf):
        v, pos = _read_varint(buf, pos)
        out.append(v)
    return out


def decode_geometry(cmds: list[int]) -> list[list[tuple[int, int]]]:
    """Paths of absolute coordinates; a ClosePath does not repeat the first vertex."""
    paths: list[list[tuple[int, int]]] = []
    x = y = 0
    k = 0
    while k < len(cmds):
        cid, count = cmds[k] & 7, cmds[k] >> 3
        k += 1
        if cid == CLOSE_PATH:
            continue
        for _ in range(count):
            x += unzigzag(cmds[k])
            y += unzigzag(cmds[k + 1])
            k += 2
            if cid == MOVE_TO:
                paths.append([(x, y)])
            else:
                paths[-1].append((x, y))
    return paths


def decode_tile(data: bytes) -> dict[str, dict]:
    """``{layer: {"extent", "version", "features": [{"type", "geometry", "attributes"}]}}``."""
    layers = {}
    for field, _, layer_buf in _fields(data):
        if field != 3:
            continue
        name, extent, version = None, DEFAULT_EXTENT, 1
        keys, values, raw_features = [], [], []
        for f, w, v in _fields(layer_buf):
            if f == 1:
                name = v.decode("utf-8")
            elif f == 2:
                raw_features.append(v)
            elif f == 3:
                keys.append(v.decode("utf-8"))
            elif f == 4:
                val = None
                for vf, vw, vv in _fields(v):
                    if vf == 1:
                        val = vv.decode("utf-8")
                    elif vf == 3:
                        val = struct.unpack("<d", vv)[0]
                    elif vf == 2:
                        val = struct.unpack("<f", vv)[0]
                    elif vf in (4, 5):
                        val = vv
                    elif vf == 6:
                        val = unzigzag(vv)
                    elif vf == 7:
                        val = bool(vv)
                values.append(val)
            elif f == 5:
                extent = v
            elif f == 15:
                version = v
        features = []
        for fb in raw_features:
            tags, gtype, geom = [], 0, []
            for f, w, v in _fields(fb):
                if f == 2:
                    tags = _unpack(v)
                elif f == 3:
                    gtype = v
                elif f == 4:
                    geom = _unpack(v)
            attrs = {keys[tags[i]]: values[tags[i + 1]] for i in range(0, len(tags), 2)}
            features.append({"type": gtype, "geometry": decode_geometry(geom), "attributes": attrs})
        layers[name] = {"extent": extent, "version": version, "features": features}
    return layers
