"""Bit-parallel text comparisons over whole Arrow batches of pairs.

The pair searches compare each distinct name with many catalog texts.  The
longest common subsequence of Crochemore, Iliopoulos, Pinzon and Reid (2001)
keeps one column of its dynamic-programming table in a 64-bit word when the
shorter text (the *pattern*) has at most 64 characters, so each character of
the longer text (the *text*) costs a few word operations.

numpy applies every word operation to all pairs of a batch at once.  A batch
repeats the same few texts many times (a name meets every SKU, an SKU meets
every name), so each side is dictionary-encoded first: code points and
pattern masks are built once per distinct text, and pairs only carry indices.

Lengths and characters are Unicode code points, decoded from the Arrow UTF-8
buffers with array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmatch.session import ship_by_value

ship_by_value(__name__)

WORD = 64
_ONE = np.uint64(1)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Entries of one grid of mask indices (text positions x pairs); larger runs go in chunks.
_GRID_BUDGET = 4_000_000


def code_points(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every value of a string array and each value's offsets in them.

    Value ``i`` is ``cps[offsets[i]:offsets[i + 1]]``; null values come out empty.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    width = np.int64 if pa.types.is_large_string(arr.type) else np.int32
    bufs = arr.buffers()
    if n == 0 or bufs[2] is None:
        return np.zeros(0, dtype=np.uint32), np.zeros(n + 1, dtype=np.int64)
    offs = np.frombuffer(bufs[1], dtype=width)[arr.offset: arr.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(bufs[2], dtype=np.uint8)[offs[0]: offs[-1]].astype(np.uint32)
    offs = offs - offs[0]
    lead = (raw & 0xC0) != 0x80
    if lead.all():
        return raw, offs
    # UTF-8: each lead byte starts one code point of one to four bytes
    pad = np.concatenate([raw, np.zeros(3, dtype=np.uint32)])
    at = np.nonzero(lead)[0]
    b0, b1, b2, b3 = pad[at], pad[at + 1] & 0x3F, pad[at + 2] & 0x3F, pad[at + 3] & 0x3F
    cps = np.where(
        b0 < 0x80, b0,
        np.where(b0 < 0xE0, ((b0 & 0x1F) << 6) | b1,
                 np.where(b0 < 0xF0, ((b0 & 0x0F) << 12) | (b1 << 6) | b2,
                          ((b0 & 0x07) << 18) | (b1 << 12) | (b2 << 6) | b3)))
    leads_before = np.concatenate([[0], np.cumsum(lead)])
    return cps.astype(np.uint32), leads_before[offs]


def _encode(arr: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary indices (-1 for null) and the distinct values of a string array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    enc = pc.dictionary_encode(arr)
    return np.asarray(enc.indices.fill_null(-1), dtype=np.int64), enc.dictionary


@dataclass
class PairBatch:
    """Pairs of texts, each side pointing into one table of distinct texts.

    For pair ``i``: ``pattern[i]`` and ``text[i]`` index distinct texts with
    ``p_len[i] <= t_len[i]``; ``null[i]`` marks a pair with a null side.
    """

    ids: np.ndarray        # dense character ids of all distinct texts, concatenated
    starts: np.ndarray     # where each distinct text starts in ``ids``
    lengths: np.ndarray    # code points of each distinct text
    k: int                 # size of the character alphabet
    pattern: np.ndarray
    text: np.ndarray
    p_len: np.ndarray
    t_len: np.ndarray
    null: np.ndarray

    @classmethod
    def of(cls, a: pa.Array, b: pa.Array) -> "PairBatch":
        ia, da = _encode(a)
        ib, db = _encode(b)
        cps_a, off_a = code_points(da)
        cps_b, off_b = code_points(db)
        cps = np.concatenate([cps_a, cps_b])
        starts = np.concatenate([off_a[:-1], off_b[:-1] + len(cps_a)])
        lengths = np.concatenate([np.diff(off_a), np.diff(off_b)])
        null = (ia < 0) | (ib < 0)
        ua = np.where(null, 0, ia)
        ub = np.where(null, 0, ib + len(da))
        if len(lengths) == 0:
            lengths = np.zeros(1, dtype=np.int64)
            starts = np.zeros(1, dtype=np.int64)
        la, lb = lengths[ua], lengths[ub]
        swap = la > lb
        if len(cps):
            present = np.zeros(int(cps.max()) + 1, dtype=bool)
            present[cps] = True
            dense = np.cumsum(present) - 1
            ids, k = dense[cps].astype(np.int64), int(dense[-1]) + 1
        else:
            ids, k = np.zeros(0, dtype=np.int64), 1
        return cls(ids, starts, lengths, k, np.where(swap, ub, ua), np.where(swap, ua, ub),
                   np.minimum(la, lb), np.maximum(la, lb), null)

    def word_pairs(self) -> np.ndarray:
        """Pairs the bit-parallel scans handle: no null side, pattern of 1 to 64 characters."""
        return np.nonzero(~self.null & (self.p_len > 0) & (self.p_len <= WORD))[0]

    def masks(self) -> np.ndarray:
        """``masks[u * k + c]`` has bit ``i`` set when character ``i`` of distinct text ``u`` is ``c``.

        Built for every distinct text; bits beyond the 64th character are dropped.
        """
        n_u, k = len(self.lengths), self.k
        lens = np.minimum(self.lengths, WORD)
        owner = np.repeat(np.arange(n_u, dtype=np.int64), lens)
        pos = np.arange(len(owner), dtype=np.int64) - np.repeat(np.cumsum(lens) - lens, lens)
        key = owner * k + self.ids[np.repeat(self.starts, lens) + pos]
        # positions of one character in one text are distinct bits, so their sum is their union;
        # each 32-bit half sums exactly in a double
        low = pos < 32
        lo = np.bincount(key[low], weights=np.ldexp(1.0, pos[low]), minlength=n_u * k)
        hi = np.bincount(key[~low], weights=np.ldexp(1.0, pos[~low] - 32), minlength=n_u * k)
        return lo.astype(np.uint64) | (hi.astype(np.uint64) << np.uint64(32))

    def chunks(self, run: np.ndarray):
        """Yield ``(pairs, grid)`` for ``run`` sorted by text length.

        ``grid[j, i]`` is the mask index of character ``j`` of pair ``i``'s text
        against its pattern; entries past the text's end are never read.
        """
        run = run[np.argsort(self.t_len[run], kind="stable")]
        lo, m = 0, len(run)
        while lo < m:
            hi = m
            while hi - lo > 1 and (hi - lo) * int(self.t_len[run[hi - 1]]) > _GRID_BUDGET:
                hi = lo + (hi - lo) // 2
            sel = run[lo:hi]
            tl = self.t_len[sel]
            n = len(sel)
            col = np.repeat(np.arange(n, dtype=np.int64), tl)
            row = np.arange(len(col), dtype=np.int64) - np.repeat(np.cumsum(tl) - tl, tl)
            grid = np.zeros((int(tl[-1]), n), dtype=np.int64)
            grid[row, col] = (self.pattern[sel] * self.k)[col] + self.ids[self.starts[self.text[sel]][col] + row]
            yield sel, grid
            lo = hi


def _width_mask(p_len: np.ndarray) -> np.ndarray:
    return np.where(p_len >= WORD, _ALL, (_ONE << np.minimum(p_len, 63).astype(np.uint64)) - _ONE)


def _active_from(t_len: np.ndarray, width: int) -> np.ndarray:
    """Index of the first pair still scanning at each step; ``t_len`` is ascending."""
    return np.searchsorted(t_len, np.arange(width), side="right")


def lcs_scan(batch: PairBatch, run: np.ndarray) -> np.ndarray:
    """Longest common subsequence length of the pairs ``run``, in the order given."""
    masks = batch.masks()
    out = np.zeros(len(batch.p_len), dtype=np.int64)
    for sel, grid in batch.chunks(run):
        n = len(sel)
        v = np.full(n, _ALL)
        u, w = np.empty(n, dtype=np.uint64), np.empty(n, dtype=np.uint64)
        first = _active_from(batch.t_len[sel], grid.shape[0])
        for j in range(grid.shape[0]):
            s = first[j]
            v_s, u_s, w_s = v[s:], u[s:], w[s:]
            np.take(masks, grid[j, s:], out=u_s)
            np.bitwise_and(u_s, v_s, out=u_s)
            np.add(v_s, u_s, out=w_s)
            np.subtract(v_s, u_s, out=u_s)
            np.bitwise_or(w_s, u_s, out=v_s)
        p_len = batch.p_len[sel]
        out[sel] = p_len - np.bitwise_count(v & _width_mask(p_len)).astype(np.int64)
    return out[run]


def lcs_table(names: pa.Array, texts: pa.Array, cells: int = 1 << 14) -> np.ndarray:
    """Longest common subsequence length of every name with every text: one row per name, one column per text.

    A null counts as an empty text.  Each text takes as many words of 64 characters as it needs; each character of a
    name updates all texts at once, for as many names together as fit ``cells``.
    """
    points, offsets = code_points(texts)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")  # longest first: later words belong to the first columns
    column = np.empty(len(order), np.int64)
    column[order] = np.arange(len(order))
    owner = np.repeat(column, lengths)
    at = np.arange(len(points)) - np.repeat(offsets[:-1], lengths)
    alphabet, ids = np.unique(points, return_inverse=True)
    words = []
    for low in range(0, max(int(lengths.max(initial=0)), 1), WORD):
        width = np.clip(lengths[order] - low, 0, WORD)
        width = width[:max(np.count_nonzero(width), 1)] if low else width
        masks = np.zeros((len(alphabet) + 1, len(width)), np.uint64)  # the last row is for characters no text has
        here = (at >= low) & (at < low + WORD)
        np.bitwise_or.at(masks, (ids[here], owner[here]), _ONE << (at[here] - low).astype(np.uint64))
        words.append((masks, np.where(width > 0, _width_mask(width), np.uint64(0)), width))

    points, offsets = code_points(names)
    found = np.searchsorted(alphabet, points)
    known = found < len(alphabet)
    known[known] = alphabet[found[known]] == points[known]
    ids = np.where(known, found, len(alphabet))
    n_names, by_length = np.diff(offsets), np.argsort(-np.diff(offsets), kind="stable")
    table = np.zeros((len(n_names), len(lengths)), np.int64)
    step = max(1, cells // max(len(lengths), 1))
    for some in (by_length[i:i + step] for i in range(0, len(by_length), step)):
        starts, sizes = offsets[some], n_names[some]
        state = [np.full((len(some), len(width)), _ALL) for _, _, width in words]
        both, total = np.empty_like(state[0]), np.empty_like(state[0])
        active = np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left")  # names longer than each position
        for j, n in enumerate(active):
            letters, carry = ids[starts[:n] + j], None
            for (masks, _, width), v in zip(words, state):
                v_n, u, s = v[:n], both.ravel()[:n * len(width)].reshape(n, -1), total.ravel()[:n * len(width)].reshape(n, -1)
                np.take(masks, letters, axis=0, out=u, mode="clip")
                np.bitwise_and(u, v_n, out=u)
                np.add(v_n, u, out=s)
                if len(words) > 1:
                    over = s < v_n
                    if carry is not None:
                        s += carry[:, :len(width)]
                        over |= carry[:, :len(width)] & (s == 0)
                    carry = over
                np.subtract(v_n, u, out=u)
                np.bitwise_or(s, u, out=v_n)
        for (_, mask, width), v in zip(words, state):
            table[some[:, None], order[None, :len(width)]] += width - np.bitwise_count(v & mask).astype(np.int64)
    return table


def _letters(names: pa.Array, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each character of ``names`` in ``alphabet`` (its length for others), and each name's offsets in them."""
    points, offsets = code_points(names)
    return _places(points, alphabet), offsets


def _places(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Where each value stands in the distinct values ``ordered``; their number for a value that is not among them."""
    at = np.searchsorted(ordered, values)
    known = at < len(ordered)
    known[known] = ordered[at[known]] == values[known]
    return np.where(known, at, len(ordered))


def _grams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` characters as one number, and the text that it stands in."""
    points, offsets = code_points(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    n = max(len(points) - size + 1, 0)
    gram = np.zeros(n, np.int64)
    for i in range(size):
        gram = (gram << 21) | points[i:i + n]
    inside = owner[:n] == owner[size - 1:]
    return gram[inside], owner[:n][inside]


def _numbered(gram: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grams sorted by text, each with its number among equal ones of the text."""
    order = np.lexsort((gram, owner))
    gram, owner, at = gram[order], owner[order], np.arange(len(order))
    new = np.ones(len(at), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return gram, owner, at - np.maximum.accumulate(np.where(new, at, 0))


def shared_grams(names: pa.Array, texts: pa.Array, size: int) -> np.ndarray:
    """How many runs of ``size`` (1 or 2) characters each name shares with each text, repeats included.

    The second "an" of a text is another feature than its first, so that a product of two 0/1 matrices counts them all.
    """
    gram, owner = _grams(texts, size)
    alphabet, gram = np.unique(gram, return_inverse=True)
    gram, owner, number = _numbered(gram, owner)
    most = int(number.max(initial=0)) + 1
    features, column = np.unique(gram * most + number, return_inverse=True)
    of_texts = np.zeros((len(features), len(texts)), np.float32)
    of_texts[column, owner] = 1
    gram, owner = _grams(names, size)
    gram, owner, number = _numbered(_places(gram, alphabet), owner)
    column = np.where((gram < len(alphabet)) & (number < most), _places(gram * most + number, features), len(features))
    of_names = np.zeros((len(names), len(features) + 1), np.float32)  # the last column is for features no text has
    of_names[owner, column] = 1
    return of_names[:, :-1] @ of_texts


def edit_distances(names: pa.Array, texts: pa.Array, name: np.ndarray, text: np.ndarray, pairs: int = 4096) -> np.ndarray:
    """Edit distance of the pairs ``names[name[i]]`` and ``texts[text[i]]``; a null counts as an empty text.

    The bit-parallel scan of Myers (1999): a column of the distance table is kept as its steps up and down, 64 characters
    of the text in a word, and each character of a name updates ``pairs`` pairs at once.
    """
    points, offsets = code_points(texts)
    lengths = np.diff(offsets)
    alphabet, ids = np.unique(points, return_inverse=True)
    k, at = len(alphabet) + 1, np.arange(len(points)) - np.repeat(offsets[:-1], lengths)
    masks = np.zeros((int(lengths.max(initial=1) - 1) // WORD + 1, len(texts) * k), np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    np.bitwise_or.at(masks, (at // WORD, owner * k + ids), _ONE << (at % WORD).astype(np.uint64))
    letters, starts = _letters(names, alphabet)
    sizes, words = np.diff(starts)[name], np.maximum(lengths - 1, 0)[text] // WORD + 1
    out, top, none = sizes.astype(np.int64), np.uint64(WORD - 1), np.uint64(0)
    order = np.lexsort((-sizes, words))
    cuts = np.searchsorted(words[order], np.unique(words))
    for same in np.split(order, cuts[1:]):  # texts of equally many words
        for run in (same[i:i + pairs] for i in range(0, len(same), pairs)):
            base, start, size, n_words = text[run] * k, starts[name[run]], sizes[run], int(words[run[0]])
            up, down = np.full((n_words, len(run)), _ALL), np.zeros((n_words, len(run)), np.uint64)
            active = np.searchsorted(-size, -np.arange(int(size[0])), side="left")  # names longer than each position
            for j, n in enumerate(active):
                here, more, less = base[:n] + letters[start[:n] + j], _ONE, none  # the table's first row grows by one
                for w in range(n_words):
                    v, d, same_letter = up[w, :n], down[w, :n], masks[w][here]
                    blocked = same_letter | d
                    same_letter |= less
                    equal = (((same_letter & v) + v) ^ v) | same_letter
                    right, left = d | ~(equal | v), v & equal
                    next_more, next_less = (right >> top, left >> top) if w + 1 < n_words else (_ONE, none)
                    right, left = (right << _ONE) | more, (left << _ONE) | less
                    up[w, :n], down[w, :n] = left | ~(blocked | right), right & blocked
                    more, less = next_more, next_less
            for w in range(n_words):
                width = np.clip(lengths[text[run]] - w * WORD, 0, WORD)
                used = np.where(width > 0, _width_mask(width), none)
                out[run] += np.bitwise_count(up[w] & used).astype(np.int64) - np.bitwise_count(down[w] & used)
    return out
