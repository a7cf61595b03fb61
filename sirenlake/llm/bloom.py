"""Bloom filters over 64-bit keys, which let most rows of a table avoid a shuffle.

A filter has no false negatives. Its size is capped, so it is safe to broadcast; a saturated filter
passes more false positives to the exact check downstream, but does not change the result.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

from sirenlake.llm.arrays import mix, run_bounds
from sirenlake.sources.storage import stored

# These settings give a false positive rate of about 0.2%.
BITS_PER_KEY = 20
NUM_HASHES = 6

MAX_FILTER_BYTES = 64 * 2**20
KEYS_PER_SHARD = 2**23

# A shard probes and inserts this many keys at a time, however short the incoming key arrays are.
KEYS_PER_CHUNK = 2**12


class BloomFilter:
    """A blocked Bloom filter: a key maps to one 64-bit word, so a probe costs one memory access."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @staticmethod
    def words_for(num_keys: int) -> int:
        return math.ceil(num_keys * BITS_PER_KEY / 64) + 1

    @staticmethod
    def locate(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask in a filter of length ``words``."""
        hashes = mix(keys)
        bit_hashes = mix(hashes)
        masks = np.zeros(len(keys), np.uint64)
        for hash_index in range(NUM_HASHES):
            masks |= np.uint64(1) << ((bit_hashes >> 6 * hash_index) & 63)
        return (hashes % words).view(np.int64), masks.view(np.int64)

    def add(self, keys: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self.locate(keys, len(self.words)))

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = self.locate(keys, len(self.words))
        return self.words[word_indices] & masks == masks


def find_candidate_duplicate_keys(
    keys: DataFrame, keys_per_shard: int = KEYS_PER_SHARD
) -> DataFrame:
    """Return every ``key`` that occurs more than once, plus a few false positives.

    A single filter of all keys would not fit on one machine, so it is sharded, one task per shard.
    Each shard receives its keys as packed arrays and emits those it may have seen before.
    """
    num_rows = keys.count()
    num_shards = math.ceil(num_rows / keys_per_shard) or 1
    num_words = BloomFilter.words_for(num_rows // num_shards)

    def pack_by_shard(batches):
        for batch in batches:
            unique_keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
            batch_keys = np.repeat(unique_keys, np.minimum(counts, 2))
            batch_keys = batch_keys[np.argsort(batch_keys % num_shards)]
            bounds = run_bounds(batch_keys % num_shards)
            by_shard = pa.ListArray.from_arrays(bounds, batch_keys)
            yield pa.record_batch(
                {"shard": batch_keys[bounds[:-1]] % num_shards, "met": by_shard}
            )

    def find_shard_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = BloomFilter(np.zeros(num_words, np.int64))
        candidates = np.empty(0, np.int64)
        for batch in batches:
            batch_keys = batch["met"].flatten().to_numpy()
            candidate_chunks = [candidates]
            for start in range(0, len(batch_keys), KEYS_PER_CHUNK):
                chunk_keys, counts = np.unique(
                    batch_keys[start : start + KEYS_PER_CHUNK], return_counts=True
                )
                candidate_chunks.append(
                    chunk_keys[seen.might_contain(chunk_keys) | (counts > 1)]
                )
                seen.add(chunk_keys)
            candidates = np.unique(np.concatenate(candidate_chunks))
        yield pa.record_batch({"key": candidates})

    packed = keys.select("key").mapInArrow(pack_by_shard, "shard long, met array<long>")
    return packed.groupBy("shard").applyInArrow(find_shard_candidates, "key long")


def broadcast_filter(
    keys: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> Broadcast[BloomFilter]:
    """Build a Bloom filter from the ``key`` column and broadcast it for use inside tasks."""
    keys = stored(keys.select("key"))
    num_words = min(BloomFilter.words_for(keys.count()), max_filter_bytes // 8)

    def locate_keys(batches):
        for batch in batches:
            word_indices, masks = BloomFilter.locate(batch["key"].to_numpy(), num_words)
            yield pa.record_batch({"word": word_indices, "bits": masks})

    key_masks = keys.mapInArrow(locate_keys, "word long, bits long")
    word_masks = key_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(BloomFilter(words))


def membership_test(
    keys: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Broadcast a Bloom filter of the ``key`` column and return a UDF that tests membership."""
    bloom_broadcast = broadcast_filter(keys, max_filter_bytes)

    @arrow_udf("boolean")
    def might_contain(probe_keys: pa.Array) -> pa.Array:
        return pa.array(bloom_broadcast.value.might_contain(probe_keys.to_numpy()))

    return might_contain
