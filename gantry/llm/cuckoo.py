"""A cuckoo filter whose slots point at stored digests, so that every hit can be verified."""

from array import array

SLOTS = 4
MAX_KICKS = 200


class DigestIndex:
    """Live digests of one bucket of the corpus.

    The filter holds a 16-bit fingerprint per digest in one of two candidate
    rows of four slots. A slot also names the stored digest behind it; a
    fingerprint hit counts only if that digest is equal. When an insertion
    finds no room, the filter doubles and is rebuilt from the stored digests.
    """

    def __init__(self, rows: int = 256):
        if rows < 1 or rows & (rows - 1):
            raise ValueError("rows must be a power of two")
        self.digests: list[bytes | None] = []
        self.live = 0
        self._clear(rows)

    def _clear(self, rows: int) -> None:
        self.mask = rows - 1
        self.marks = array("H", bytes(2 * SLOTS * rows))
        self.refs = array("q", bytes(8 * SLOTS * rows))

    def _place(self, digest: bytes) -> tuple[int, int]:
        head = int.from_bytes(digest[:10], "little")
        return (head >> 16) & self.mask, (head & 0xFFFF) or 1

    def _other(self, row: int, mark: int) -> int:
        return row ^ ((mark * 0x5BD1E995 >> 7) & self.mask)

    def _slot(self, digest: bytes) -> int:
        row, mark = self._place(digest)
        for r in (row, self._other(row, mark)):
            for slot in range(r * SLOTS, r * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.digests[self.refs[slot]] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> int:
        """The reference of a live digest, or -1."""
        slot = self._slot(digest)
        return -1 if slot < 0 else self.refs[slot]

    def insert(self, digest: bytes) -> int:
        """Add a digest that is not live; returns its reference."""
        ref = len(self.digests)
        self.digests.append(digest)
        self.live += 1
        if not self._settle(digest, ref):
            self._resize()
        return ref

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest; false if it was not live."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.digests[self.refs[slot]] = None
        self.marks[slot] = 0
        self.live -= 1
        return True

    def _settle(self, digest: bytes, ref: int) -> bool:
        row, mark = self._place(digest)
        for r in (row, self._other(row, mark)):
            for slot in range(r * SLOTS, r * SLOTS + SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.refs[slot] = mark, ref
                    return True
        for kick in range(MAX_KICKS):
            slot = row * SLOTS + (ref + kick) % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            ref, self.refs[slot] = self.refs[slot], ref
            row = self._other(row, mark)
            for free in range(row * SLOTS, row * SLOTS + SLOTS):
                if not self.marks[free]:
                    self.marks[free], self.refs[free] = mark, ref
                    return True
        return False

    def _resize(self) -> None:
        rows = self.mask + 1
        while True:
            rows *= 2
            self._clear(rows)
            if all(self._settle(d, ref) for ref, d in enumerate(self.digests) if d is not None):
                return
