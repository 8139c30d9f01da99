"""Pack tokenized documents into as few sequences of fixed length as possible."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laneshift.llm.pieces import encoder, ids_as_bytes
from laneshift.llm.rows import read_documents, slices, stored

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces that one task packs together. Larger groups waste a little less room.
GROUP_PIECES = 200_000


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, add the end id and cut what exceeds the capacity.

    One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked
    for, the ids. Only the first piece of a cut document may be shorter than
    the capacity. A null or empty text is the end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, ids_as_bytes)
        end = ids_as_bytes([end_id])
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                values, pieces, first = encode(part["text"])
                for doc, a, b in zip(part["doc_id"].to_pylist(), first[:-1], first[1:], strict=True):
                    ids = b"".join([*map(values.__getitem__, pieces[a:b].tolist()), end])
                    n = len(ids) // 4
                    bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for k, (x, y) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        own = ids[4 * x : 4 * y]
                        rows.append((doc, k, x, y - x, zlib.crc32(own), *([np.frombuffer(own, "<i4")] * with_ids)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)], names=names
                    )

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def pack_lengths(lengths: list[int], capacity: int, patience: int = 200) -> list[list[int]]:
    """Bins of lengths, each adding up to the capacity at most, as few as can be found.

    Starts from best fit, longest first. Then takes the emptiest bin and tries
    to empty it into the other underfull ones: it moves a length over, or
    exchanges one of its lengths, or two, for a smaller one. Every step fills
    a fuller bin further and so increases the sum of squared fills. Stops at
    the lower bound, or when ``patience`` bins in a row could not be emptied.
    """
    open_bins: dict[int, list[list[int]]] = defaultdict(list)  # by room left
    rooms = np.zeros(capacity + 1, bool)
    for x in sorted(lengths, reverse=True):
        fit = int(rooms[x:].argmax()) + x
        if rooms[fit]:
            b = open_bins[fit].pop()
            rooms[fit] = bool(open_bins[fit])
        else:
            b, fit = [], capacity
        b.append(x)
        open_bins[fit - x].append(b)
        rooms[fit - x] = True
    done = open_bins.pop(0, [])
    left = [b for _, bins in sorted(open_bins.items(), reverse=True) for b in bins]
    least = max(-(-sum(lengths) // capacity), sum(2 * x > capacity for x in lengths))
    return done + _empty_bins(left, capacity, least - len(done), patience)


def _empty_bins(bins: list[list[int]], capacity: int, least: int, patience: int) -> list[list[int]]:
    """Local search over underfull bins, the emptiest first."""
    kept: list[list[int]] = []
    owner = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    size = np.array([x for b in bins for x in b], np.int64)
    room = np.array([capacity - sum(b) for b in bins], np.int64)
    failed = 0
    for source in range(len(bins)):
        mine = size[owner == source].tolist()
        if len(kept) + len(bins) - source <= least or failed >= patience:
            break
        room[source] = -1  # takes nothing in
        while mine:
            mine.sort(reverse=True)
            target = int(np.where(room >= mine[0], room, capacity + 1).argmin())
            if room[target] >= mine[0]:  # move
                x = mine.pop(0)
                size, owner = np.append(size, x), np.append(owner, target)
                room[target] -= x
                continue
            best = None
            pairs = [(x,) for x in dict.fromkeys(mine)] + [(x, y) for i, x in enumerate(mine) for y in mine[i + 1 :]][:8]
            for out in pairs:  # one or two for one
                gain = sum(out) - size
                fits = (gain > 0) & (gain <= room[owner])
                k = int(np.where(fits, gain, 0).argmax()) if len(size) else 0
                if len(size) and fits[k] and (best is None or gain[k] > best[0]):
                    best = (int(gain[k]), out, k)
            if best is None:
                break
            gain, out, k = best
            target, back = int(owner[k]), int(size[k])
            for x in out:
                mine.remove(x)
            mine.append(back)
            size[k] = out[0]
            for x in out[1:]:
                size, owner = np.append(size, x), np.append(owner, target)
            room[target] -= gain
        mask = owner != source
        size, owner = size[mask], owner[mask]
        if mine:
            kept.append(mine)
            failed += 1
        else:
            failed = 0
    rest: dict[int, list[int]] = defaultdict(list)
    for x, b in zip(size.tolist(), owner.tolist(), strict=True):
        rest[b].append(x)
    return kept + list(rest.values())


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and its place there, without gaps.

    ``pieces`` is what :func:`token_pieces` returns. Adds sequence_id and
    offset. Pieces are dealt at random to groups of about ``group_pieces``,
    which tasks pack independently; only lengths and ids move, not tokens.
    Equal lengths are interchangeable, so the packing works on lengths alone.
    """
    groups = -(-pieces.count() // group_pieces) or 1
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns(["_group"])
        lengths = table["length"].to_numpy()
        rows: dict[int, list[int]] = defaultdict(list)
        for i in np.argsort(lengths, kind="stable").tolist():
            rows[int(lengths[i])].append(i)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        base = key[0].as_py() << 32
        for number, lengths_here in enumerate(pack_lengths(lengths.tolist(), capacity)):
            at = 0
            for x in lengths_here:
                i = rows[x].pop()
                sequence[i], offset[i] = base + number, at
                at += x
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False, **options) -> DataFrame:
    """Tokenize, cut and pack documents; see :func:`token_pieces` and :func:`pack_pieces`.

    Token ids join their pieces only after packing, so no task holds those of a whole group.
    """
    capacity = options.get("capacity", SEQUENCE_TOKENS)
    pieces = token_pieces(docs, tokenizer, with_ids=with_ids, **options)
    if not with_ids:
        return pack_pieces(stored(pieces, "pieces"), capacity)
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    packed = stored(pack_pieces(pieces.drop("ids"), capacity), "places")
    return packed.join(pieces.select("_row", "ids"), "_row").drop("_row")


def packed_sequences_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_documents(spark, folder), tokenizer)
