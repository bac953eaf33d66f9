"""An adaptive, context-mixing range coder for blocks of token ids.

The probability of the next id is a weighted sum of three predictions: the frequencies of all ids so far
(order 0), and the majority successor of the previous id (order 1) and of the previous two ids (order 2).
The mixing weights are learned online, separately for each combination of context confidence levels.

A block is split into lanes of consecutive ids. Each lane has its own range coder. All lanes share one model
and advance in lockstep, so each step is a few vectorized operations. All arithmetic is integer. Block layout::

    magic "TRC1" | id count | alphabet size | CRC-32 of the ids | words per lane (16 bits each) | words | CRC-32

Integers are little-endian and 32 bits wide unless noted. The final checksum covers all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tillstream.llm.ragged import lengths_to_offsets

MAX_ALPHABET = 1 << 19

_MAGIC = b"TRC1"
_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")
_IDS_PER_LANE = 512
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONFIDENCE_BITS, _SUREST = 3, 7
_PAIR_SLOT_BITS = 18
_STEPS_PER_REWEIGHING, _STEPS_PER_RECOUNT = 8, 128
_WORD_MODULUS = np.uint64(1 << 32)


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids below ``MAX_ALPHABET`` with a fresh model, so the block can be decoded independently."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET or ids.min(initial=0) < 0:
        raise ValueError(f"ids must be from 0 to {MAX_ALPHABET - 1}")
    ids = np.ascontiguousarray(ids, "<u4")
    lanes, steps = _block_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, lanes * steps - len(ids)))
        .reshape(lanes, steps)
        .T.astype(np.int32, order="C")
    )
    model = _ProbabilityModel(alphabet_size, lanes)
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, 2**64 - 1, np.uint64)
    # Reserve two extra words per lane to flush its final lower bound.
    words = np.empty((steps + 2, lanes), np.uint32)
    is_emitted = np.ones((steps + 2, lanes), bool)
    carries = np.empty((steps, lanes), bool)
    for step, symbols in enumerate(ids_by_step):
        model.predict()
        start, size = model.observe(symbols)
        width >>= _TOTAL_BITS
        start *= width
        low += start
        width *= size
        np.less(low, start, out=carries[step])
        words[step] = low >> 32
        shift = (
            np.less(width, _WORD_MODULUS, out=is_emitted[step]).astype(np.uint64) << 5
        )
        low <<= shift
        width <<= shift
    words[steps], words[steps + 1] = low >> 32, low
    _propagate_carries(words, is_emitted, carries)
    header = _HEADER.pack(_MAGIC, len(ids), alphabet_size, zlib.crc32(ids))
    lane, step = np.divmod(np.flatnonzero(is_emitted.T), steps + 2)
    body = (
        header
        + np.bincount(lane).astype("<u2").tobytes()
        + words[step, lane].astype("<u4").tobytes()
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into uint32 token ids."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
        raise CorruptBlockError("the bytes of a token block are damaged")
    _, num_ids, alphabet_size, ids_checksum = _HEADER.unpack_from(body)
    lanes, steps = _block_shape(num_ids)
    read_offsets = (
        lengths_to_offsets(
            np.frombuffer(body, "<u2", lanes, _HEADER.size).astype(np.int64)
        )[:-1]
        + 2
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + 2 * lanes).copy()
    model = _ProbabilityModel(alphabet_size, lanes)
    code_offset = (
        words[read_offsets - 2].astype(np.uint64) << 32 | words[read_offsets - 1]
    )
    width = np.full(lanes, 2**64 - 1, np.uint64)
    ids_by_step = np.empty((steps, lanes), np.int32)
    for symbols in ids_by_step:
        model.predict()
        width >>= _TOTAL_BITS
        symbols[:] = model.symbols_at((code_offset // width).astype(np.int32))
        start, size = model.observe(symbols)
        code_offset -= start * width
        width *= size
        renorm_lanes = np.flatnonzero(width < _WORD_MODULUS)
        code_offset[renorm_lanes] = (
            code_offset[renorm_lanes] << 32 | words[read_offsets[renorm_lanes]]
        )
        width[renorm_lanes] <<= 32
        read_offsets[renorm_lanes] += 1
    ids = ids_by_step.T.astype("<u4", order="C").ravel()[:num_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError(
            "a token block does not decode to the ids that were written"
        )
    return ids


def _block_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for ``num_ids`` ids. Trailing lanes are padded with id 0."""
    lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return lanes, -(-num_ids // lanes)


def _propagate_carries(
    words: np.ndarray, is_emitted: np.ndarray, carries: np.ndarray
) -> None:
    """Propagate each overflow of a lane's lower bound into its previously emitted words."""
    pending = np.zeros(words.shape[1], bool)
    for step in reversed(range(len(carries))):
        applied = pending & is_emitted[step]
        words[step] += applied
        pending = pending & ~applied | applied & (words[step] == 0) | carries[step]


class _SuccessorTable:
    """Tracks each context's predicted next id and its confidence with a running majority vote."""

    def __init__(self, num_contexts: int):
        self._slots = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        """Load ``guess`` and ``confidence`` for each lane's context."""
        self._contexts = contexts
        slots = self._slots.take(contexts, mode="wrap")
        self.guess, self.confidence = slots >> _CONFIDENCE_BITS, slots & _SUREST

    def vote(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Update the votes, replacing a zero-vote prediction on a miss. If lanes share a context, the last write wins."""
        votes = self.confidence + hits + hits - 1
        replace_mask = votes >> 31
        votes -= votes >> _CONFIDENCE_BITS
        prediction = self.guess ^ ((self.guess ^ symbols) & replace_mask)
        self._slots[self._contexts] = prediction << _CONFIDENCE_BITS | votes


class _ProbabilityModel:
    """Divides each lane's range of ``2 ** _TOTAL_BITS`` into one interval per id, in ascending id order.

    An interval's size is the id's frequency times the order-0 weight, plus the mass of each order that predicts it.
    """

    def __init__(self, alphabet_size: int, lanes: int):
        self._orders = _SuccessorTable(alphabet_size), _SuccessorTable(
            1 << _PAIR_SLOT_BITS
        )
        self._last = self._second_last = np.zeros(lanes, np.intp)
        self._steps = 0
        self._counts, self._uncounted = np.zeros(alphabet_size, np.int64), [self._last]
        self._credit = np.tile(
            np.array([[8], [1], [1]]) << _WEIGHT_BITS, 2 << 2 * _CONFIDENCE_BITS
        )
        self._recount()
        self._reweigh()

    def predict(self) -> None:
        order1, order2 = self._orders
        order1.look_up(self._last)
        order2.look_up(
            (self._second_last * 0x9E3779B1 >> 9 ^ self._last * 5)
            & (1 << _PAIR_SLOT_BITS) - 1
        )
        confidences = order1.confidence << _CONFIDENCE_BITS | order2.confidence
        self._situation = confidences + confidences + (order1.guess == order2.guess)
        packed_weights = self._weights.take(self._situation, mode="wrap")
        weights = (
            packed_weights >> _WEIGHT_BITS,
            packed_weights & (1 << _WEIGHT_BITS) - 1,
        )
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = [weight << _FREQUENCY_BITS for weight in weights]

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Invert each lane's CDF by subtracting the predicted ids' masses and looking up the rest in the order-0 table."""
        if self._owners is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._owners = np.repeat(ids, self._frequencies)
        order1, order2 = self._orders
        order2_first_mask = (order2.guess - order1.guess) >> 31
        preceding_masses = (
            self._masses[1] & order2_first_mask,
            self._masses[0] & ~order2_first_mask,
        )
        residual = points
        for order, mass, preceding_mass in zip(
            self._orders, self._masses, preceding_masses
        ):
            offset = (
                points
                - preceding_mass
                - self._base_weight * self._before.take(order.guess, mode="wrap")
            )
            residual = residual - np.minimum(offset & ~(offset >> 31), mass)
        return self._owners.take(
            residual.view(np.uint32) // self._base_weight.view(np.uint32), mode="wrap"
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's id and return the start and size of its interval before the update."""
        indexes = symbols.astype(np.intp)
        start = self._base_weight * self._before.take(indexes, mode="wrap")
        contributions = [
            self._base_weight * self._frequencies.take(indexes, mode="wrap")
        ]
        for order, mass in zip(self._orders, self._masses):
            hits = (order.guess == symbols).astype(np.int32)
            start += mass & (order.guess - symbols) >> 31
            contributions.append(mass * hits)
            order.vote(symbols, hits)
        size = contributions[0] + contributions[1] + contributions[2]
        self._second_last, self._last = self._last, indexes
        self._uncounted.append(indexes)
        self._steps += 1
        is_power_of_two = self._steps.bit_count() == 1
        if is_power_of_two or self._steps % _STEPS_PER_REWEIGHING == 0:
            self._give_credit(contributions, size)
            self._reweigh()
        if is_power_of_two or self._steps % _STEPS_PER_RECOUNT == 0:
            self._recount()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _give_credit(self, contributions: list[np.ndarray], size: np.ndarray) -> None:
        """Run an expectation-maximization step, crediting each order with its share of the observed id's probability."""
        self._credit -= self._credit >> 3
        for credit, contribution in zip(self._credit, contributions):
            np.add.at(
                credit,
                self._situation,
                (contribution.astype(np.int64) << _WEIGHT_BITS) // size,
            )

    def _reweigh(self) -> None:
        """Recompute the mixing weights. Order 0 always keeps a nonzero weight so that every id can be encoded."""
        order1_weight, order2_weight = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credit.sum(axis=0)
        )
        self._weights = (order1_weight << _WEIGHT_BITS | order2_weight).astype(np.int32)

    def _recount(self) -> None:
        alphabet_size = len(self._counts)
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=alphabet_size
        )
        smoothed = 32 * self._counts + 1
        self._frequencies = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - alphabet_size) // smoothed.sum()
        ).astype(np.int32)
        self._before = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._uncounted, self._owners = [], None
