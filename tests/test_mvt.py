from terrasum.functions.mvt import (
    LINESTRING,
    POINT,
    POLYGON,
    LayerBuilder,
    decode_tile,
    encode_tile,
    line_geometry,
    point_geometry,
    polygon_geometry,
)


def test_ring_commands_match_specification_example():
    assert polygon_geometry([[(3, 6), (8, 12), (20, 34), (3, 6)]]) == [9, 6, 12, 18, 10, 12, 24, 44, 15]


def test_winding_and_collapse():
    # clockwise on screen (y down) is positive area: kept as is
    shell = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    hole = [(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)]
    g = polygon_geometry([list(reversed(shell)), hole, [(5, 5), (5, 5), (5, 5), (5, 5)]])
    layer = LayerBuilder("buildings")
    layer.add(POLYGON, g, {})
    rings = decode_tile(encode_tile([layer]))["buildings"]["features"][0]["geometry"]
    assert len(rings) == 2

    def area(pts):
        return sum(pts[k][0] * pts[(k + 1) % len(pts)][1] - pts[(k + 1) % len(pts)][0] * pts[k][1] for k in range(len(pts)))

    assert area(rings[0]) > 0 and area(rings[1]) < 0
    assert polygon_geometry([[(1, 1), (2, 2), (1, 1), (1, 1)]]) == []


def test_round_trip_layers_and_values():
    layer = LayerBuilder("mixed")
    layer.add(POINT, point_geometry([(1, 2)]), {"name": "Café", "n": 3})
    layer.add(LINESTRING, line_geometry([[(0, 0), (5, 5), (5, 5), (9, 1)]]), {"n": 3, "w": 2.5})
    layer.add(POLYGON, polygon_geometry([[(0, 0), (4, 0), (4, 4), (0, 0)]]), {"errors": "", "v": None})
    tile = decode_tile(encode_tile([layer]))["mixed"]
    assert tile["version"] == 2 and tile["extent"] == 4096
    f = tile["features"]
    assert [x["type"] for x in f] == [1, 2, 3]
    assert f[0]["attributes"] == {"name": "Café", "n": 3}
    assert f[1]["geometry"] == [[(0, 0), (5, 5), (9, 1)]]
    assert f[2]["attributes"] == {"errors": ""}
