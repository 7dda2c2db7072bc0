"""Planet dumps, written value by value for the test."""

import zlib

import pytest

from roadedits.sources.planet import planet_nodes


def number(value):
    return bytes([value & 127 | 128]) + number(value >> 7) if value > 127 else bytes([value])


def zigzag(value):
    return number(2 * value if value >= 0 else -2 * value - 1)


def field(k, value):
    return number(k << 3) + number(value) if isinstance(value, int) else number(k << 3 | 2) + number(len(value)) + value


def dense(nodes):
    steps = [b"".join(zigzag(b - a) for a, b in zip((0, *values), values)) for values in zip(*nodes)]
    return field(2, field(1, steps[0]) + field(5, b"") + field(8, steps[1]) + field(9, steps[2]))


def single(nodes):
    return b"".join(field(1, b"".join(number(k << 3) + zigzag(v) for k, v in zip((1, 8, 9), node))) for node in nodes)


def framed(kind, content, packed=True):
    blob = field(2, len(content)) + field(3, zlib.compress(content)) if packed else field(1, content)
    header = field(1, kind) + field(3, len(blob))
    return len(header).to_bytes(4, "big") + header + blob


def test_nodes_of_a_dump(spark, tmp_folder):
    one = [(-5, 599999999, -1799999999), (7, -900000000, 1800000000), (1 << 40, 0, 1)]
    two = [(3, 12, -7), (4, -1, 0)]
    blocks = [framed(b"OSMHeader", field(4, b"DenseNodes")), framed(b"OSMData", field(1, b"") + field(2, dense(one))),
              framed(b"OSMData", field(2, field(3, b"a way")) + field(2, single(two)) + field(2, field(2, b"")), packed=False),
              # coarser steps from another origin; the negative offset is stored as its complement
              framed(b"OSMData", field(2, dense([(9, 5, 6)])) + field(17, 1000) + field(19, (1 << 64) - 2000) + field(20, 3000))]
    path = f"{tmp_folder}/small.osm.pbf"
    with open(path, "wb") as file:
        file.write(b"".join(blocks))
    wanted = sorted([(i, lon / 1e7, lat / 1e7) for i, lat, lon in one + two] + [(9, 9e-6, 3e-6)])
    for task_bytes, tasks in ((1, 3), (1 << 20, 1)):
        found = planet_nodes(spark, f"file:{path}", task_bytes)
        assert sorted(map(tuple, found.collect())) == wanted and found.rdd.getNumPartitions() == tasks
    with open(path, "wb") as file:
        file.write(b"".join(blocks)[:-3])
    with pytest.raises(Exception, match="cut short"):
        planet_nodes(spark, path).collect()
