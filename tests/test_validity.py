import time

import numpy as np
import pytest

from terrasum.functions.validity import polygon_is_valid, valid_polygons


def sq(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_simple_shapes():
    assert polygon_is_valid([sq(0, 0, 1, 1)])
    assert polygon_is_valid([[[2, 2], [3, 2], [2, 3], [2, 2]]])
    # winding does not matter
    assert polygon_is_valid([list(reversed(sq(0, 0, 1, 1)))])


def test_ring_structure():
    assert not polygon_is_valid([[[0, 0], [1, 0], [1, 1], [0, 1]]])  # unclosed
    assert not polygon_is_valid([[[0, 0], [1, 0], [0, 0]]])  # three points
    assert not polygon_is_valid([[[0, 0], [1, 0], [2, 0], [0, 0]]])  # collinear, no area
    # repeated consecutive vertices are ignored
    assert polygon_is_valid([[[0, 0], [1, 0], [1, 0], [1, 1], [0, 1], [0, 0]]])


def test_self_intersection():
    assert not polygon_is_valid([[[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]])  # bow-tie
    # figure eight touching itself at a vertex
    assert not polygon_is_valid([[[0, 0], [2, 0], [1, 1], [2, 2], [0, 2], [1, 1], [0, 0]]])


def test_holes():
    shell = sq(0, 0, 4, 4)
    assert polygon_is_valid([shell, sq(1, 1, 2, 2)])
    assert not polygon_is_valid([shell, sq(5, 5, 6, 6)])  # hole outside
    assert not polygon_is_valid([shell, sq(1, 1, 3, 3), sq(1.5, 1.5, 2, 2)])  # nested holes
    assert not polygon_is_valid([shell, sq(3, 1, 5, 2)])  # hole crossing the shell
    # hole touching the shell at one point keeps the interior connected
    assert polygon_is_valid([shell, [[0, 2], [1, 1], [1, 3], [0, 2]]])
    # touching at two points cuts the interior apart
    assert not polygon_is_valid([shell, [[0, 2], [2, 0], [2, 2], [0, 2]]])
    # two holes touching each other and the shell in a cycle
    assert not polygon_is_valid([shell, [[0, 2], [2, 2], [1, 3], [0, 2]], [[0, 2], [2, 2], [1, 1], [0, 2]]])


def test_holes_meeting_at_one_point_leave_the_interior_connected():
    shell = sq(-4, -4, 4, 4)
    holes = [[[0, 0], [2, 1], [1, 2], [0, 0]], [[0, 0], [-2, 1], [-1, 2], [0, 0]], [[0, 0], [1, -2], [-1, -2], [0, 0]]]
    assert polygon_is_valid([shell, *holes])
    # two holes meeting at two points enclose a part of it
    assert not polygon_is_valid([shell, [[0, -1], [-2, 0], [0, 1], [-1, 0], [0, -1]], [[0, -1], [2, 0], [0, 1], [1, 0], [0, -1]]])


def test_polygons_checked_together_do_not_meet():
    shapes = [[sq(0, 0, 1, 1)], [[[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]], [sq(0, 0, 1, 1)], [], [sq(0, 0, 4, 4), sq(1, 1, 2, 2)], [[[0, 0], [1, 0], [0, 0]]], [sq(0.5, 0, 1, 1)]]
    x, y = np.array([p for s in shapes for r in s for p in r], float).T
    found = valid_polygons(x, y, np.array([len(r) for s in shapes for r in s]), np.array([len(s) for s in shapes]))
    assert found.tolist() == [polygon_is_valid(s) if s else False for s in shapes] == [True, False, True, False, True, False, True]


@pytest.mark.parametrize("along", [0, 1])
def test_long_rings_take_seconds(along):
    turns = np.linspace(0, 2 * np.pi, 100_000, endpoint=False)
    circle = np.column_stack([np.cos(turns), np.sin(turns)])
    # a comb whose long teeth all lie beside each other
    at = np.arange(100_000)
    comb = np.concatenate([np.column_stack([at // 2, (at + 1) // 2 % 2]), [[50_001, 0], [50_001, -1], [-1, -1], [-1, 0]]]).astype(float)
    for ring, axis in ((circle, 0), (comb[:, :: -1 if along else 1], along)):
        ring = np.concatenate([ring, ring[:1]])
        crossed = ring.copy()
        crossed[700, axis] -= 10.5
        sizes, start = (np.array([len(ring)]), np.array([1])), time.monotonic()
        assert valid_polygons(*ring.T, *sizes).all() and time.monotonic() - start < 20
        assert not valid_polygons(*crossed.T, *sizes).any()


def test_rings_that_turn_one_way_but_go_round_twice_are_invalid():
    star = [[float(np.cos(4 * np.pi * k / 5)), float(np.sin(4 * np.pi * k / 5))] for k in range(5)]
    assert not polygon_is_valid([[*star, star[0]]])
    regular = [[float(np.cos(2 * np.pi * k / 5)), float(np.sin(2 * np.pi * k / 5))] for k in range(5)]
    assert polygon_is_valid([[*regular, regular[0]]]) and polygon_is_valid([[*regular, regular[0]][::-1]])
