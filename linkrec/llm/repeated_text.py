"""Removal of every byte covered by a long string that also starts somewhere else.

Equal strings are found with a suffix sort, but only where one can lie.

1. Every window of ``WINDOW`` bytes names one anchor: the ``GRAM``-byte string in
   it whose hash is least.  Equal windows name equal anchors at the same place, so
   a window can only be repeated if its anchor is.
2. For each repeated anchor, the bytes of all windows that name it are cut out.
   They meet other contexts of that anchor in one task.
3. The suffixes that begin at the anchors are merge-sorted.  Two suffixes are
   compared by the length of their common extension, which a binary search over
   polynomial prefix hashes finds in logarithmic time.  The order of the suffixes
   that begin one byte further left follows by a stable sort on that byte, so one
   sort serves all windows.  Equal windows stand next to each other; the bytes of
   those that set a result are compared.

A text or context that a task has seen twice is known to be repeated.  Its rows are
settled there, and one row tells the other tasks.  So a passage in a third of
all documents sends a row for each task, not for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.llm import common

WINDOW = 200
GRAM = 50
# Contexts that a task merges before it passes them on.
CONTEXT_BYTES = 16 << 20
# Contexts that are compared at once: their hashes take about 40 bytes for each.
COMPARED_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class PrefixHashes:
    """Polynomial hashes, modulo 2^64, of any substring of a byte string."""

    def __init__(self, raw, base: int = HASH_BASES[0]):
        import numpy as np

        size = len(raw) + 1
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        inverse = np.full(size, pow(base, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        terms = np.multiply.accumulate(inverse)[:-1] * (raw.astype(np.uint64) + np.uint64(1))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def of(self, starts, lengths):
        return (self.sums[starts + lengths] - self.sums[starts]) * self.powers[starts]


def anchors(texts: list[bytes], window: int = WINDOW, gram: int = GRAM) -> tuple:
    """All anchors of a list of texts: (text number, first window, its distance to the anchor, more windows, hash).

    Windows that name an anchor begin at consecutive places.
    """
    import numpy as np

    raw = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    if len(raw) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = PrefixHashes(raw)
    grams = (hashes.sums[gram:] - hashes.sums[:-gram]) * hashes.powers[: len(raw) - gram + 1]
    mixed = grams ^ (grams >> np.uint64(32))
    mixed *= np.uint64(HASH_BASES[1])
    # The hash's upper half above the position: the least is the leftmost of equals.
    least = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = 1, window - gram + 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: width - reach], least[reach - width :])
    # Windows may not reach over the end of their text.
    text_of = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + window <= ends[text_of])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    places = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]) | (text_of[starts[1:]] != text_of[starts[:-1]])]))
    first, last = starts[new], starts[np.concatenate([new[1:], [len(starts)]]) - 1]
    text = text_of[first]
    place = places[new]
    return text, first - (ends[text] - sizes[text]), place - first, last - first, mixed[place].view(np.int64)


def suffix_order(hashes: PrefixHashes, raw, starts, sizes, groups):
    """The lexicographic order of suffixes inside each group; rows of a group stand together."""
    import numpy as np

    def less(a, b):
        """Whether suffix a comes before suffix b, by their common extension."""
        low, high = np.zeros(len(a), np.int64), np.minimum(sizes[a], sizes[b])
        limit = high.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = hashes.of(starts[a], middle) == hashes.of(starts[b], middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        ended = low == limit
        at = np.where(ended, 0, low)
        return np.where(ended, sizes[a] < sizes[b], raw[starts[a] + at] < raw[starts[b] + at])

    order = np.arange(len(starts))
    first = np.searchsorted(groups, groups)
    size = np.searchsorted(groups, groups, side="right") - first
    width = 1
    while len(size) and width < size.max():
        slots = np.flatnonzero(size > width)
        place, begin = slots - first[slots], first[slots]
        pair, is_left = place // (2 * width) * (2 * width), place // width % 2 == 0
        other = np.minimum(pair + np.where(is_left, width, 0), size[slots])
        other_end = np.minimum(other + width, size[slots])
        low, high, item = other.copy(), other_end, order[slots]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            there, here = order[begin[open_] + middle], item[open_]
            # An item goes behind smaller ones; from the right run also behind equal ones.
            left = is_left[open_]
            before = less(np.where(left, there, here), np.where(left, here, there)) == left
            low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
        own = place - pair - np.where(is_left, 0, width)
        merged = order.copy()
        merged[begin + pair + own + low - other] = item
        order, width = merged, width * 2
    return order


def repeated_windows(contexts: list[bytes], distances, more, groups, window: int = WINDOW) -> tuple:
    """Per context its first and last window that also occurs in another one; -1 if none does.

    ``distances`` are the anchors' places in the contexts, ``more`` the numbers of
    windows after the first, ``groups`` sorted numbers of the anchors.
    """
    import numpy as np

    raw = np.frombuffer(b"".join(contexts) + b"\0", np.uint8)
    sizes = np.array([len(c) for c in contexts], np.int64)
    begins = np.cumsum(sizes) - sizes
    anchor = begins + distances
    for base in HASH_BASES:
        hashes = PrefixHashes(raw, base)
        order = suffix_order(hashes, raw, anchor, sizes - distances, groups)
        first, last = np.full(len(contexts), -1), np.full(len(contexts), -1)
        twin_first, twin_last = np.zeros((2, len(contexts), 2), np.int64)
        for back in range(int(distances.max(initial=-1)) + 1):
            if back:
                order = order[distances[order] >= back]
                order = order[np.argsort(groups[order] * 256 + raw[anchor[order] - back], kind="stable")]
            here = order[distances[order] - back <= more[order]]
            found = hashes.of(anchor[here] - back, window)
            same = np.flatnonzero((found[1:] == found[:-1]) & (groups[here[1:]] == groups[here[:-1]]))
            for one, two in ((here[same], here[same + 1]), (here[same + 1], here[same])):
                at, twin = distances[one] - back, np.stack([two, distances[two] - back], axis=1)
                new = last[one] < 0
                last[one[new]], twin_last[one[new]] = at[new], twin[new]
                first[one], twin_first[one] = at, twin
        true = all(
            contexts[i][at[i] : at[i] + window] == contexts[j][k : k + window]
            for at, twins in ((first, twin_first), (last, twin_last))
            for i in np.flatnonzero(at >= 0)
            for j, k in (twins[i],)
        )
        if true:
            return first, last
    raise ArithmeticError("hashes of different strings collided under every base")


def _table(columns: dict, kinds: dict):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([pa.array(columns[n], k) for n, k in kinds.items()], list(kinds))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Columns doc_id, text and ``spans``: byte ranges [start, end) covered by repeated strings.

    Ranges are sorted and may overlap; a document without any has null.
    A null text is empty.  Rows that repeat a ``doc_id`` are documents of their own,
    so equal rows repeat each other.
    """
    common.prepare(docs)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))

    def find_anchors(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        kinds = {"route": pa.int64(), "gram": pa.int64(), "doc_id": pa.int64(), "version": pa.int64(), "site": pa.int64()}
        found: list[tuple] = []

        def settle():
            """Grams seen twice here are repeated: send their rows on by document, and one notice by gram."""
            doc, null, version, site, gram = (np.concatenate(c) for c in zip(*found))
            _, place, many = np.unique(gram, return_inverse=True, return_counts=True)
            known = many[place] > 1
            notices = np.unique(gram[known])
            for at in range(0, len(gram), 50_000):
                part = slice(at, at + 50_000)
                row = {"route": np.where(known, site ^ version, gram)[part], "gram": pa.array(gram[part], mask=known[part])}
                row |= {"doc_id": pa.array(doc[part], mask=null[part]), "version": version[part], "site": site[part]}
                yield _table(row, kinds)
            none = pa.nulls(len(notices), pa.int64())
            yield _table({"route": notices, "gram": notices, "doc_id": none, "version": none, "site": none}, kinds)

        for batch in batches:
            raw = [(t or "").encode() for t in batch.column("text").to_pylist()]
            doc, version = batch.column("doc_id"), batch.column("version").to_numpy(zero_copy_only=False)
            null, doc = doc.is_null().to_numpy(zero_copy_only=False), doc.fill_null(0).to_numpy(zero_copy_only=False)
            at = 0
            while at < len(raw):
                end, size = at, 0
                while end < len(raw) and (end == at or size + len(raw[end]) <= CHUNK_BYTES):
                    size, end = size + len(raw[end]), end + 1
                text, first, distance, more, gram = anchors(raw[at:end], window)
                text = text + at
                found.append((doc[text], null[text], version[text], first << 16 | distance << 8 | more, gram))
                at = end
            if sum(len(f[0]) for f in found) > 1_000_000:
                yield from settle()
                found = []
        if found:
            yield from settle()

    def repeated_anchors(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        schema = pa.schema([(n, pa.int64()) for n in ("gram", "doc_id", "version", "site")])
        waiting = []
        for batch in batches:
            settled = batch.filter(pc.is_null(batch.column("gram")))
            yield settled.select(["doc_id", "version", "site"])
            waiting.append(batch.filter(pc.is_valid(batch.column("gram"))))
        asked = pa.Table.from_batches(waiting, schema)
        gram = asked["gram"].to_numpy()
        _, place, many = np.unique(gram, return_inverse=True, return_counts=True)
        again = asked.filter(pa.array((many[place] > 1) if len(gram) else np.zeros(0, bool)))
        again = again.filter(pc.is_valid(again["site"]))
        yield from again.select(["doc_id", "version", "site"]).to_batches(max_chunksize=50_000)

    sites = (
        texts.mapInArrow(find_anchors, "route long, gram long, doc_id long, version long, site long")
        .repartition("route")
        .select("gram", "doc_id", "version", "site")
        .mapInArrow(repeated_anchors, "doc_id long, version long, site long")
        .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.collect_list("site").alias("sites"))
    )
    own = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version").eqNullSafe(F.col("_version")))

    def cut_contexts(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from xxhash import xxh64_intdigest

        kinds = {n: pa.int64() for n in ("route", "doc_id", "version", "start", "distance", "more")} | {"context": pa.binary()}
        seen: dict[tuple, list] = {}
        size = 0

        def settle():
            """Contexts seen twice here are repeated as a whole: their documents are done, others are told once."""
            rows = []
            for (distance, context), members in seen.items():
                route = xxh64_intdigest(context[distance : distance + GRAM]) - (1 << 63)
                more = len(context) - window
                if len(members) == 1:
                    rows.append((route, *members[0], distance, more, context))
                else:
                    rows.append((route, None, None, None, distance, more, context))
                    rows += [(m[2] ^ (m[1] or 0), *m, distance, more, None) for m in members]
                while len(rows) >= 5_000:
                    yield _table(dict(zip(kinds, zip(*rows[:5_000]))), kinds)
                    del rows[:5_000]
            if rows:
                yield _table(dict(zip(kinds, zip(*rows))), kinds)

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("doc_id", "version", "text", "sites")]
            for doc_id, version, text, doc_sites in zip(*columns):
                raw = text.encode()
                for site in set(doc_sites):
                    start, distance, more = site >> 16, site >> 8 & 255, site & 255
                    context = raw[start : start + more + window]
                    seen.setdefault((distance, context), []).append((doc_id, version, start))
                    size += len(context) + 300
                if size > CONTEXT_BYTES:
                    yield from settle()
                    seen.clear()
                    size = 0
        yield from settle()

    def compare_contexts(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        kinds = {n: pa.int64() for n in ("doc_id", "version", "start", "end")}

        def compare(rows: pa.Table):
            """Contexts of whole groups, sorted by route."""
            groups = np.unique(rows["route"].to_numpy(), return_inverse=True)[1]
            distance, more = rows["distance"].to_numpy(), rows["more"].to_numpy()
            first, last = repeated_windows(rows["context"].to_pylist(), distance, more, groups, window)
            hit = pa.array((first >= 0) & rows["version"].is_valid().to_numpy())
            start = rows["start"].fill_null(0).to_numpy()
            found = pa.table(
                [rows["doc_id"], rows["version"], pa.array(start + first), pa.array(start + last + window)], names=list(kinds)
            )
            yield from found.filter(hit).to_batches(max_chunksize=50_000)

        held = None
        for batch in batches:
            done = batch.filter(pc.is_null(batch.column("context")))
            if done.num_rows:
                ends = pc.add(pc.add(done.column("start"), done.column("more")), window)
                yield pa.RecordBatch.from_arrays([*(done.column(n) for n in ("doc_id", "version", "start")), ends], list(kinds))
            fresh = pa.Table.from_batches([batch.filter(pc.is_valid(batch.column("context")))])
            held = fresh if held is None else pa.concat_tables([held, fresh])
            if held.nbytes > COMPARED_BYTES:
                # The last group may go on in the next batch.
                whole = int(np.searchsorted(held["route"].to_numpy(), held["route"][-1].as_py()))
                if whole:
                    yield from compare(held.slice(0, whole))
                    held = held.slice(whole).combine_chunks()
        if held is not None and held.num_rows:
            yield from compare(held)

    spans = (
        texts.join(sites, own)
        .select("doc_id", "version", "text", "sites")
        .mapInArrow(
            cut_contexts,
            "route long, doc_id long, version long, start long, distance long, more long, context binary",
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(compare_contexts, "doc_id long, version long, start long, end long")
        .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_found"))
    )

    return texts.join(spans, own, "left").select("doc_id", "text", F.col("_found").alias("spans"))


def remove_spans(marked: DataFrame) -> DataFrame:
    """Cut the spans out of each text: doc_id, n_bytes, n_removed, n_spans and the kept bytes."""
    common.prepare(marked)

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "spans"))):
                raw, parts, at, runs = (text or "").encode(), [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > at or not runs:
                        parts.append(raw[at : span[0]])
                        runs += 1
                    at = max(at, span[1])
                parts.append(raw[at:])
                kept = b"".join(parts)
                rows.append((doc_id, len(raw), len(raw) - len(kept), runs, kept))
            if rows:
                yield _table(dict(zip(kinds, zip(*rows))), kinds)

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
