"""Spark data source for the nodes of planet dumps (``.osm.pbf``).

A dump is a sequence of compressed blocks.  Their headers are read once to learn
where each one lies; the blocks themselves are read and decoded by the tasks.

    spark.dataSource.register(PlanetNodes)
    spark.read.format("planet_nodes").load("/data/planet.osm.pbf")
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Compressed bytes that one task reads.
TASK_BYTES = 32 << 20
NODES = pa.schema([("id", pa.int64()), ("lon", pa.float64()), ("lat", pa.float64())])


def _varint(data: memoryview, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def fields(data: memoryview) -> Iterator[tuple[int, int | memoryview]]:
    """The fields of a protocol buffer message: their numbers with an integer or the bytes."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        kind = tag & 7
        if kind == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


def signed(value):
    """Undo the zigzag coding of signed numbers."""
    return (value >> 1) ^ -(value & 1)


def packed(data: memoryview) -> np.ndarray:
    """All signed numbers of a packed field."""
    raw = np.frombuffer(data, np.uint8)
    last = np.flatnonzero(raw < 128)
    if not len(last):
        return np.zeros(0, np.int64)
    first = np.concatenate([[0], last[:-1] + 1])
    place = np.arange(len(raw)) - np.repeat(first, last - first + 1)
    value = np.add.reduceat((raw & 127).astype(np.uint64) << (7 * place).astype(np.uint64), first)
    return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)


def block_nodes(blob: memoryview) -> Iterator[pa.RecordBatch]:
    """Decode the nodes of one block, stored one by one or densely as steps from node to node."""
    content = dict(fields(blob))
    if 1 not in content and 3 not in content:
        raise ValueError("a block of the dump is neither plain nor zlib-compressed")
    block = memoryview(content[1] if 1 in content else zlib.decompress(content[3]))
    parts = list(fields(block))
    numbers = {number: value for number, value in parts if number in (17, 19, 20)}
    # offsets are plain 64-bit numbers, so negative ones come as their complement
    south, west = ((numbers.get(k, 0) + (1 << 63)) % (1 << 64) - (1 << 63) for k in (19, 20))
    unit = numbers.get(17, 100)

    def batch(ids: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array((west + unit * lons) / 1e9), pa.array((south + unit * lats) / 1e9)], schema=NODES)

    for group in (value for number, value in parts if number == 2):
        single = []
        for number, value in fields(group):
            if number == 2:
                dense = dict(fields(value))
                if 1 in dense:
                    yield batch(*(np.cumsum(packed(dense[k])) for k in (1, 8, 9)))
            elif number == 1:
                node = dict(fields(value))
                single.append([signed(node[k]) for k in (1, 8, 9)])
        if single:
            yield batch(*np.array(single, np.int64).T)


def _opened(path: str) -> pa.NativeFile:
    if ":/" in path:
        store, path = fs.FileSystem.from_uri(path.replace("file:///", "file:/").replace("file:/", "file:///"))
    else:
        store = fs.LocalFileSystem()
    return store.open_input_file(path)


@dataclass
class Blocks(InputPartition):
    """Places (offset, size) of blocks that one task reads."""

    places: list[tuple[int, int]]


class PlanetReader(DataSourceReader):
    def __init__(self, path: str, task_bytes: int):
        self.path, self.task_bytes = path, task_bytes

    def partitions(self) -> list[Blocks]:
        tasks, held = [], self.task_bytes
        with _opened(self.path) as file:
            end, at = file.size(), 0
            while at < end:
                file.seek(at)
                size = int.from_bytes(file.read(4), "big")
                header = dict(fields(memoryview(file.read(size))))
                at += 4 + size
                if bytes(header[1]) == b"OSMData":
                    if held >= self.task_bytes:
                        tasks.append(Blocks([]))
                        held = 0
                    tasks[-1].places.append((at, header[3]))
                    held += header[3]
                at += header[3]
            if at > end:
                raise ValueError(f"the dump {self.path} is cut short")
        return tasks or [Blocks([])]

    def read(self, partition: Blocks) -> Iterator[pa.RecordBatch]:
        with _opened(self.path) as file:
            for at, size in partition.places:
                file.seek(at)
                yield from block_nodes(memoryview(file.read(size)))


class PlanetNodes(DataSource):
    """Nodes (id, lon, lat) of a planet dump; option ``taskBytes`` sets how much a task reads."""

    @classmethod
    def name(cls) -> str:
        return "planet_nodes"

    def schema(self) -> str:
        return "id bigint, lon double, lat double"

    def reader(self, schema) -> PlanetReader:
        return PlanetReader(self.options["path"], int(self.options.get("taskBytes", TASK_BYTES)))


def planet_nodes(spark: SparkSession, path: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Read the nodes (id, lon, lat in degrees) of the dump at ``path``, which all tasks must be able to open.

    Ways and relations are passed over.  The source is shipped to the Python
    workers by value, so they need not have this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PlanetNodes)
    return spark.read.format("planet_nodes").option("taskBytes", task_bytes).load(path)
