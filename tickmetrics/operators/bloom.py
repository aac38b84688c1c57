"""A compact filter of the trade keys seen so far (a Bloom filter) that grows with them.

The filter is a list of layers, each ``GROWTH`` times as large as the one before
and with more bits per key, so that the false positives of all layers together
stay below one in a hundred, however many keys arrive.  New keys go into the last
layer; when it is full, a new one is opened and the old ones are never touched again.

A layer is a table of 512-bit blocks.  All eight bits of a key ``(symbol,
trade_id)`` lie in one block, one in each of its eight words, so testing a key
takes one row of the filter and no regrouping: an anti-join keeps the keys that
no layer holds.  A key that was added is always found.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_CAPACITY = 1_000_000
GROWTH = 4
BITS_PER_KEY = 12  # of the first layer; two more in each further one
BROADCAST_BLOCKS = 400_000  # of 72 bytes
WORDS = [f"word{i}" for i in range(8)]  # a block's 64-bit words


class Layer(NamedTuple):
    """The layer's number (from 0), how many keys it holds, and the first run whose blocks make it up."""

    number: int
    keys: int = 0
    since: int = 0

    @property
    def capacity(self) -> int:
        return FIRST_CAPACITY * GROWTH**self.number

    @property
    def blocks(self) -> int:
        return math.ceil(self.capacity * (BITS_PER_KEY + 2 * self.number) / 512)


def layer_for(layers: list[Layer], keys: int) -> Layer:
    """The layer that takes ``keys`` more keys, counting them: the last one or,
    if that would overfill it, a new one that is large enough."""
    layer = layers[-1] if layers else Layer(0)
    while layer.keys + keys > layer.capacity:
        layer = Layer(layer.number + 1)
    return layer._replace(keys=layer.keys + keys)


def _block(layer: Layer) -> Column:
    return F.pmod(F.xxhash64(F.lit(layer.number), "symbol", "trade_id"), F.lit(layer.blocks))


def _bits() -> list[Column]:
    """A key's bit in each word of its block."""
    places, one = F.xxhash64("trade_id", "symbol"), F.lit(1).cast("long")
    place = lambda word: F.shiftrightunsigned(places, 6 * word).bitwiseAND(63).cast("int")
    return [F.call_function("shiftleft", one, place(i)) for i in range(len(WORDS))]


def blocks_of(keys: DataFrame, layer: Layer) -> DataFrame:
    """``layer, block`` and its eight words, for the blocks that ``keys`` set bits in."""
    bits = keys.select(_block(layer).alias("block"), *(b.alias(w) for b, w in zip(_bits(), WORDS)))
    merged = bits.groupBy("block").agg(*(F.bit_or(w).alias(w) for w in WORDS))
    return merged.select(F.lit(layer.number).alias("layer"), "block", *WORDS)


def merged(blocks: DataFrame) -> DataFrame:
    """One row per block from the parts of a filter that several runs have written."""
    return blocks.groupBy("layer", "block").agg(*(F.bit_or(w).alias(w) for w in WORDS))


def unseen(rows: DataFrame, blocks: DataFrame, layers: list[Layer]) -> DataFrame:
    """The ``rows`` (symbol, trade_id and others) whose keys no layer of ``blocks`` holds.

    A small layer is broadcast; its number of blocks bounds its size.
    """
    for layer in layers:
        own = merged(blocks.where(F.col("layer") == layer.number))
        held = _block(layer) == own["block"]
        for word, bit in zip(WORDS, _bits()):
            held = held & (own[word].bitwiseAND(bit) != 0)
        rows = rows.join(F.broadcast(own) if layer.blocks <= BROADCAST_BLOCKS else own, held, "left_anti")
    return rows
