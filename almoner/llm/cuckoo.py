"""One shard of the digest index: a cuckoo filter (Fan et al., 2014) and its stored keys."""

from __future__ import annotations

import random
from array import array

DIGEST_BYTES = 32
SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
INITIAL_BUCKETS = 64


class CuckooFilter:
    """Cuckoo filter that stores 16-bit fingerprints of SHA-256 digests.

    Each fingerprint has two candidate buckets of four slots. There are no false negatives, and
    the false positive rate is about 1 in 8,000.
    """

    def __init__(self, slots: bytes = bytes(2 * SLOTS_PER_BUCKET * INITIAL_BUCKETS)):
        self.slots = array("H", slots)
        self._mask = len(self.slots) // SLOTS_PER_BUCKET - 1

    def __contains__(self, digest: bytes) -> bool:
        return self._find(*self._address(digest)) is not None

    def insert(self, digest: bytes) -> bool:
        """Insert a digest and return whether the insert succeeded.

        On overflow one fingerprint is lost, so the filter must be rebuilt.
        """
        fingerprint, *buckets = self._address(digest)
        rng = None
        for _ in range(MAX_KICKS):
            if (free_slot := self._find(0, *buckets)) is not None:
                self.slots[free_slot] = fingerprint
                return True
            rng = rng or random.Random(digest)
            bucket = rng.choice(buckets)
            victim_slot = bucket * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self.slots[victim_slot] = self.slots[victim_slot], fingerprint
            buckets = [self._other(bucket, fingerprint)]
        return False

    def delete(self, digest: bytes) -> None:
        """Remove a digest, which must have been inserted previously."""
        self.slots[self._find(*self._address(digest))] = 0

    def _address(self, digest: bytes) -> tuple[int, int, int]:
        fingerprint = int.from_bytes(digest[:2]) or 1
        bucket = int.from_bytes(digest[2:8]) & self._mask
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) & self._mask

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            entries = self.slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if value in entries:
                return bucket * SLOTS_PER_BUCKET + entries.index(value)
        return None


class DigestShard:
    """A cuckoo filter backed by its full digests, which allow safe deletion and resizing."""

    def __init__(self, slots: bytes | None = None, digests: bytes = b""):
        self.filter = CuckooFilter(slots) if slots else CuckooFilter()
        self.live = dict.fromkeys(
            digests[start : start + DIGEST_BYTES]
            for start in range(0, len(digests), DIGEST_BYTES)
        )

    def insert(self, digest: bytes) -> bool:
        """Add a digest and return whether it already matched the filter (may be a false positive)."""
        hit = digest in self.filter
        if not hit or digest not in self.live:
            self.live[digest] = None
            if not self.filter.insert(digest):
                self._resize()
        return hit

    def delete(self, digest: bytes) -> bool:
        """Remove a digest and return whether it was present."""
        was_present = digest in self.filter and digest in self.live
        if was_present:
            del self.live[digest]
            self.filter.delete(digest)
        return was_present

    def state(self) -> dict[str, bytes]:
        """Serialise this shard as the constructor arguments that restore it."""
        return {"slots": self.filter.slots.tobytes(), "digests": b"".join(self.live)}

    def _resize(self) -> None:
        while True:
            self.filter = CuckooFilter(bytes(2 * len(self.filter.slots.tobytes())))
            if all(map(self.filter.insert, self.live)):
                return
