"""Data structures too large for one machine, stored as one Arrow file per shard in a shared directory.

A block of texts queries the shards using packets: rows of ``block``, ``shard`` and a compressed ``payload`` holding the
entire request or reply for that pair. Spark shuffles the packets, and each task opens only the shards they address.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from metricloom.llm.batches import split_by_budget
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

PACKET_DDL = "block string, shard int, payload binary"

# Request handler for an open shard; returns one reply per payload.
ShardHandler = Callable[[list[bytes]], list[bytes]]

_PACKET_SCHEMA = pa.schema(
    {"block": pa.string(), "shard": pa.int32(), "payload": pa.binary()}
)
_PAYLOAD_BYTES_PER_BATCH = 2**20


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize non-negative integer arrays. Byte planes are compressed separately, so small values stay compact."""
    header, planes, codec = [], [], pa.Codec("zstd")
    for values in arrays:
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        byte_matrix = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
        )
        array_planes = [
            codec.compress(
                np.ascontiguousarray(byte_matrix[:, byte_index]), asbytes=True
            )
            for byte_index in range(width)
        ]
        header += [len(values), width, *map(len, array_planes)]
        planes += array_planes
    return b"".join([np.array([len(header), *header], "<u4").tobytes(), *planes])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize a ``pack`` payload, using the narrowest of uint8, int32 and int64 safe for each array's width."""
    header_length = int.from_bytes(payload[:4], "little")
    header = iter(np.frombuffer(payload, "<u4", header_length, 4).tolist())
    body = memoryview(payload)[4 * (header_length + 1) :]
    arrays, codec = [], pa.Codec("zstd")
    for count, width in zip(header, header):
        values = np.zeros(
            count, np.uint8 if width <= 1 else np.int32 if width <= 3 else np.int64
        )
        for byte_index, size in zip(range(width), header):
            values.view(np.uint8)[byte_index :: values.itemsize] = np.frombuffer(
                codec.decompress(body[:size], count), "u1"
            )
            body = body[size:]
        arrays.append(values)
    return arrays


def joined(chunks: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the corresponding arrays of multiple packets."""
    return [np.concatenate(column) for column in zip(*chunks)]


def pack_chunks(arrays: Sequence[np.ndarray], sizes: Iterable[int]) -> list[bytes]:
    """Split arrays into consecutive chunks of the given sizes (the inverse of ``joined``) and pack each chunk."""
    return [
        pack(values[start:stop] for values in arrays)
        for start, stop in pairwise(np.cumsum([0, *sizes]))
    ]


def build_packets(block: str, payloads: Iterable[tuple[int, bytes]]) -> pa.Table:
    """Build a table with the ``PACKET_DDL`` schema from one block's (shard, payload) pairs."""
    rows = [
        {"block": block, "shard": shard, "payload": payload}
        for shard, payload in payloads
    ]
    return pa.Table.from_pylist(rows, _PACKET_SCHEMA)


def unpack_replies(replies: pa.Table) -> list[np.ndarray]:
    """Unpack and concatenate one block's replies in shard order, which matches the request order."""
    return joined(map(unpack, replies.sort_by("shard")["payload"].to_pylist()))


def serve(
    open_shard: Callable[[int], ShardHandler], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield replies to packets sorted by shard. Each shard is opened once and handles requests in small batches."""
    get_handler = lru_cache(maxsize=1)(open_shard)
    for batch in batches:
        for batch_slice in split_by_budget(
            pc.binary_length(batch["payload"]).to_numpy(), _PAYLOAD_BYTES_PER_BATCH
        ):
            for shard, group in groupby(
                batch[batch_slice].to_pylist(), lambda packet: packet["shard"]
            ):
                requests = list(group)
                replies = get_handler(shard)([packet["payload"] for packet in requests])
                rows = [
                    packet | {"payload": reply}
                    for packet, reply in zip(requests, replies)
                ]
                yield pa.RecordBatch.from_pylist(rows, _PACKET_SCHEMA)


def query_shards(
    requests: DataFrame, open_shard: Callable[[int], ShardHandler]
) -> DataFrame:
    """Replace each packet's payload with its shard's reply. Requests to a hot shard are split across tasks."""
    partitioned_requests = requests.hint("rebalance", "shard").sortWithinPartitions(
        "shard"
    )
    return partitioned_requests.mapInArrow(partial(serve, open_shard), PACKET_DDL)


@dataclass(frozen=True)
class ShardFiles:
    """Shard files of one data structure. ``folder`` is a URI, with scheme, that PyArrow can access on any executor."""

    folder: str

    def _locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        uri = f"{self.folder}/{shard:07d}.arrow"
        if uri.startswith("file:"):
            return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    def write(
        self, shard: int, table: pa.Table, compression: str | None = None
    ) -> None:
        """Write a shard to a temporary file and rename it on completion, so failed or retried tasks are safe."""
        filesystem, path = self._locate(shard)
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        options = pa.ipc.IpcWriteOptions(compression=compression)
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema, options=options
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, path)

    def open(self, shard: int) -> pa.Table:
        """Read a shard, memory-mapping it from a mounted filesystem or downloading it from remote storage."""
        filesystem, path = self._locate(shard)
        with filesystem.open_input_file(path) as source:
            return pa.ipc.open_file(source).read_all()
