"""Fingerprints of documents that tell how two versions differ.

A fingerprint is an invertible Bloom lookup sketch. The digest of each paragraph
is added to one cell of each of three rows. When two sketches are subtracted, what
both versions have cancels out. Cells that hold one digest are then peeled off,
which frees others, until all digests that differ are recovered. A sketch has as
many parts as its text needs, and larger sketches can be folded to the size of
smaller ones. A part that stays entangled is made again, larger, from the digests.
Everything is built-in functions, and a document never leaves its row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters after which a long paragraph is cut, so that one edit doesn't change all of it.
PARAGRAPH = 256
#: Where a text's first characters are cut as well. As these pieces double in length, a text of one short paragraph
#: keeps some whole when a third of it changes.
CUTS = (0, 8, 16, 32, 64, 128)
#: Cells in each of a part's three rows; a power of two. CELL_BITS is its logarithm.
CELLS, CELL_BITS = 16, 4
#: Cells of a part, and digests that it gets at most on average.
PART, HELD = 3 * CELLS, 8
#: Rounds of peeling.
ROUNDS = 10
#: Bits of a digest from which its part is read, at first and when a part is made again.
FIRST_PARTS, MORE_PARTS = 24, 36
_LOW = (1 << 48) - 1


def digests(text: Column) -> Column:
    """One number for each different piece. Its upper bits check the lower ones."""
    paragraphs = F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PARAGRAPH}}}"), F.lit(0))
    starts = F.filter(F.array(*map(F.lit, CUTS)), lambda start: start < F.char_length(text))
    opening = F.transform(starts, lambda start: F.substring(text, start + 1, F.greatest(start, F.lit(CUTS[1]))))
    named = F.transform(F.array_distinct(F.concat(paragraphs, opening)), lambda x: F.xxhash64(x).bitwiseAND(F.lit(_LOW)))
    return F.transform(F.array_distinct(named),
                       lambda x: x.bitwiseOR(F.shiftleft(F.xxhash64(x).bitwiseAND(F.lit(0x7FFF)), 48)))


def _cells(turn: int) -> str:
    """For each cell of a part the bits that it reads of a digest, and what they are in those it holds. Each row reads
    other bits, and so does each turn."""
    shifts = [CELL_BITS * (cell // CELLS) + 3 * CELL_BITS * turn for cell in range(PART)]
    return f"""array({", ".join(f"named_struct('reads', {CELLS - 1 << by}L, 'holds', {cell % CELLS << by}L)"
                               for cell, by in enumerate(shifts))})"""


def _added(keys: str, start: str) -> str:
    """A cell after adding digests to it. What is added twice cancels out."""
    return f"aggregate({keys}, {start}, (bits, k) -> if((k & cell.reads) = cell.holds, bits ^ k, bits))"


def _parts(keys: str, first_bit: int) -> str:
    """Digests dealt to as many parts as they need, a power of two: first to groups of parts, so that the work hardly
    grows faster than the text."""
    power = f"cast(ceil(log2(greatest(size({keys}), {HELD}) / {HELD})) as int)"
    chosen = lambda of, by, bits, part: f"filter({of}, x -> (shiftright(x, {by}) & (shiftleft(1L, {bits}) - 1)) = {part})"
    return f"""transform(array({power}), power -> transform(array(cast(power / 2 as int)), low -> flatten(transform(
        sequence(0, shiftleft(1, power - low) - 1), group -> transform(
            array({chosen(keys, f"{first_bit} + low", "power - low", "group")}), held -> transform(
                sequence(0, shiftleft(1, low) - 1), part -> {chosen("held", first_bit, "low", "part")}))[0])))[0])[0]"""


def _peeled(bits: str, cells: str) -> str:
    """The digests that a part's cells hold; null if some stay entangled."""
    pure = f"array_distinct(filter(state.bits, c -> c != 0 and shiftright(c, 48) = (xxhash64(c & {_LOW}L) & 32767)))"
    peel = f"""transform(array({pure}), pure -> if(size(pure) = 0, state, named_struct(
        'bits', zip_with(state.bits, {cells}, (c, cell) -> {_added("pure", "c")}), 'found', concat(state.found, pure))))[0]"""
    # Entangled digests can look like a single one. It is then found a second time when the others are.
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('bits', {bits}, 'found', cast(array() as array<bigint>)),
        (state, round) -> if(exists(state.bits, c -> c != 0), {peel}, state),
        state -> if(exists(state.bits, c -> c != 0) or size(array_distinct(state.found)) < size(state.found),
            null, state.found))"""


def sketch(keys: str) -> Column:
    """The cells of a column of digests, part after part."""
    return F.expr(f"flatten(transform({_parts(keys, FIRST_PARTS)}, own -> transform({_cells(0)}, cell -> {_added('own', '0L')})))")


def fingerprint(cells: str) -> Column:
    """A sketch as text, sixteen hex digits a cell."""
    return F.expr(f"lower(array_join(transform({cells}, c -> lpad(hex(c), 16, '0')), ''))")


def read_fingerprint(text: str) -> Column:
    """The sketch that a fingerprint was made from."""
    return F.expr(f"""transform(sequence(1, cast(length({text}) / 16 as int)),
        i -> cast(conv(substring({text}, 16 * i - 15, 16), 16, 10) as bigint))""")


def differences(a: str, b: str) -> Column:
    """For each part of the smaller of two sketches, the digests that only one version has; null for a part where they
    stay entangled."""
    folded = lambda cells: f"""aggregate(if(size({cells}) > n, sequence(1, cast(size({cells}) / n as int) - 1), array()),
        slice({cells}, 1, n), (sum, i) -> zip_with(sum, slice({cells}, i * n + 1, n), (x, y) -> x ^ y))"""
    return F.expr(f"""transform(array(least(size({a}), size({b}))), n -> transform(
        array(zip_with({folded(a)}, {folded(b)}, (x, y) -> x ^ y)), cells -> transform(
            sequence(0, cast(n / {PART} as int) - 1), part -> {_peeled(f"slice(cells, part * {PART} + 1, {PART})", _cells(0))}))[0])[0]""")


def likeness(a: str, b: str, found: str) -> Column:
    """The share of digests that two versions have in common; 1 if neither has any.

    ``found`` holds the differences of their sketches. The digests of an entangled part get a sketch of their own with
    other cells, as large as they need. In the rare part of it that stays entangled too they are compared one by one."""
    again = f"""aggregate(transform(
        {_parts("both", MORE_PARTS)}, own -> transform(
            array({_peeled(f"transform({_cells(1)}, cell -> {_added('own', '0L')})", _cells(1))}),
            more -> if(more is null, 2 * size(array_distinct(own)) - size(own), size(more)))[0]), 0, (sum, n) -> sum + n)"""
    in_part = f"filter(concat({a}, {b}), x -> (shiftright(x, {FIRST_PARTS}) & (size({found}) - 1)) = i)"
    return F.expr(f"""if(size({a}) + size({b}) = 0, 1D, 1 - aggregate(transform({found}, (one, i) ->
        if(one is null, transform(array({in_part}), both -> {again})[0], size(one))), 0, (sum, n) -> sum + n)
        / (size({a}) + size({b})))""")


def compare_digests(rows: DataFrame, first: str, others: Sequence[str]) -> DataFrame:
    """Replaces columns of digests: each by its ``<name>_fingerprint``, and all but the first also by ``near_<name>``,
    its likeness to the first."""
    names = [first, *others]
    kept = [c for c in rows.columns if c not in names]
    made = rows.select("*", *[sketch(c).alias(f"{c}_sketch") for c in names])
    made = made.select("*", *[differences(f"{first}_sketch", f"{c}_sketch").alias(f"{c}_differs") for c in others])
    return made.select(*kept, *[fingerprint(f"{c}_sketch").alias(f"{c}_fingerprint") for c in names],
                       *[likeness(first, c, f"{c}_differs").alias(f"near_{c}") for c in others])


def compare_versions(docs: DataFrame, versions: Sequence[str], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of a text and of further versions of it in other columns, and how alike each is to the text.

    Returns ``doc_id``, ``text_fingerprint``, and ``<name>_fingerprint`` and ``near_<name>`` for each version. Null
    texts are empty. Equal texts have equal fingerprints and likeness 1. Rows with repeated or null ids are compared
    like others, and other columns are ignored."""
    named = {"text": text} | {name: name for name in versions}
    keys = docs.select(F.col(doc_id).alias("doc_id"), *[digests(F.coalesce(c, F.lit(""))).alias(name) for name, c in named.items()])
    return compare_digests(keys, "text", list(versions))
