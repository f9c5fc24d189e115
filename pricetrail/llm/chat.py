"""Chat formatting at token level, with a loss mask and reversible escapes.

A turn becomes reserved ids around separately encoded segments: turn start,
role, text start, text, turn end.  Written out, the reserved ids are the
strings ``<turn>``, ``<text>`` and ``</turn>``.  Where these, or a backslash,
occur in a role or text, a backslash goes before them, so a written
conversation reads back without doubt.  The loss mask covers the tokens of
assistant texts; it is the running sum of +1 where one begins and -1 where it
ends.

Nulls: a null role or text is empty.  Repeated rows are turns of their own.
Turns with equal numbers follow in the order of their ids.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricetrail.llm.byte_bpe import ByteBpe, read_ranks
from pricetrail.llm.stretches import Remembered, joined
from pricetrail.llm.words import text_slices

CONTROLS = ("<turn>", "<text>", "</turn>")
TRAINED_ROLE = "assistant"


def escape(strings: pa.Array) -> pa.Array:
    """Put a backslash before every backslash and control string."""
    strings = pc.replace_substring(pc.fill_null(strings, ""), "\\", "\\\\")
    for control in CONTROLS:
        strings = pc.replace_substring(strings, control, "\\" + control)
    return strings


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def formatted_turns(turns: DataFrame, ranks_path: str) -> DataFrame:
    """(conv_id, turn, ids, mask) of every turn of ``turns`` (conv_id, turn, role, text).

    Reserved ids follow the vocabulary's.  mask is 1 for tokens to learn.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches):
        known = Remembered(ByteBpe(ranks.value).encode_all, np.int32)
        reserved = np.arange(len(CONTROLS), dtype=np.int32) + len(ranks.value)
        for batch in batches:
            roles = escape(batch.column("role"))
            for texts in text_slices(escape(batch.column("text"))):
                rows = texts.rows
                text_ids, text_at = known.encode(texts)
                n = len(text_at) - 1
                parts = [known.encode(part) for part in text_slices(roles[rows], 1 << 40)]
                role_ids, role_at = parts[0]
                begin = np.empty((n, 5), np.int64)
                length = np.ones((n, 5), np.int64)
                begin[:, [0, 2, 4]] = np.arange(3)
                begin[:, 1], length[:, 1] = role_at[:-1] + 3, np.diff(role_at)
                begin[:, 3], length[:, 3] = text_at[:-1] + 3 + len(role_ids), np.diff(text_at)
                ids = joined(np.concatenate([reserved, role_ids, text_ids]), begin.ravel(), length.ravel())
                end = np.cumsum(length.ravel()).reshape(n, 5)
                learned = pc.fill_null(pc.equal(batch.column("role")[rows], TRAINED_ROLE), False)
                learned = learned.to_numpy(zero_copy_only=False).astype(np.int8)
                change = np.zeros(len(ids) + 1, np.int8)
                np.add.at(change, end[:, 2], learned)
                np.add.at(change, end[:, 3], -learned)
                offsets = pa.array(np.concatenate([[0], end[:, 4]]), pa.int32())
                columns = [
                    pa.ListArray.from_arrays(offsets, pa.array(ids)),
                    pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(change[:-1], dtype=np.int8))),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id")[rows], batch.column("turn")[rows].cast(pa.int64()), *columns],
                    ["conv_id", "turn", "ids", "mask"],
                )

    out = "conv_id long, turn long, ids array<int>, mask array<byte>"
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(run, out)


def conversation_digests(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """Digests of every conversation, read back from its formatted turns.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (the text under the mask) and
    formatted_chars.  Turns stream through in order, so a conversation may be
    longer than memory.
    """
    ranks = formatted.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        pieces = sorted(ranks.value, key=ranks.value.__getitem__) + [c.encode() for c in CONTROLS]
        first = len(ranks.value)
        key = turns = None

        def written(ids) -> str:
            return b"".join(map(pieces.__getitem__, ids)).decode()

        def rows(found):
            columns = [pa.array(x, k) for x, k in zip(zip(*found), kinds)]
            return pa.RecordBatch.from_arrays(columns, names)

        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            done = []
            for conv_id, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "ids", "mask"))):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                if turns is None or conv_id.as_py() != key:
                    if turns is not None:
                        done.append((key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    key, turns, loss, n, loss_chars, chars = conv_id.as_py(), hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                start, middle, end = np.flatnonzero(ids >= first)
                role, text = unescape(written(ids[start + 1 : middle])), unescape(written(ids[middle + 1 : end]))
                learned = unescape(written(ids[mask == 1]))
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(written(ids))
            if done:
                yield rows(done)
        if turns is not None:
            yield rows([(key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    out = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(run, out)
