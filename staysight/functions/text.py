"""Column helpers for text: normalisation, regex spans with offsets, tokens.

Everything here is a JVM-side expression. A regex's matches and offsets come
from one recipe: the pattern runs once to put a mark on both sides of every
match, the text is cut at the marks, and a fold over the lengths of gaps and
matches gives code-point offsets. Offsets are 0-based and end-exclusive
throughout.

Patterns use Java syntax with ``(?dU)``: ``.`` stops only at ``\\n`` and ``\\s``
means any Unicode white space, as in the normalised text the patterns target.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAGS = "(?dU)"

# A noncharacter, which texts don't hold, and what stands for one that is there all the same.
MARK, NO_MARK = "\uffff", "\ufffe"

SPAN_TYPE = "array<struct<start:int,end:int,text:string>>"
# Spans are placed in blocks of so many.
BLOCK = 64

# A token is a run of letters, a run of decimal digits, or one character that
# is neither a letter, a digit nor white space.
TOKEN = FLAGS + r"\p{L}+|\p{Nd}+|[^\p{L}\p{Nd}\s]"

# Curly quotes folded to straight ones.
CURLY_QUOTES = {"‘": "'", "’": "'", "“": '"', "”": '"'}


def _accent_table() -> tuple[str, str]:
    """Latin letters with an accent, cedilla or diaeresis, and their base letters.

    Built from Unicode decompositions: a letter of the Latin blocks whose
    canonical decomposition is one ASCII letter followed by combining marks
    maps to that letter, lower-cased.
    """
    src, dst = [], []
    blocks = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for cp in blocks:
        ch = chr(cp)
        if not unicodedata.category(ch).startswith("L"):
            continue
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if len(parts) < 2 or not ("a" <= base.lower() <= "z") or not base.isascii():
            continue
        if all(unicodedata.category(m) == "Mn" for m in marks):
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


def _space_table() -> str:
    """Unicode space separators other than the plain space."""
    return "".join(
        chr(cp) for cp in range(0x80, 0x3001) if unicodedata.category(chr(cp)) == "Zs"
    )


_ACCENTED, _BASES = _accent_table()
_SPACES = _space_table()
_FROM = _ACCENTED + "".join(CURLY_QUOTES) + _SPACES
_TO = _BASES + "".join(CURLY_QUOTES.values()) + " " * len(_SPACES)


def normalize_text(text: Column) -> Column:
    """The same-length normalised text that concept patterns match against.

    Lower-case; fold accented Latin letters to their base letter, curly quotes
    to straight ones and Unicode spaces to a plain space. The dotted capital I
    is mapped first, since lower-casing would make it two characters. Every
    other character, line ends included, is kept, so offsets carry over.
    """
    return F.translate(F.lower(F.translate(text, "İ", "i")), _FROM, _TO)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it inside ``body``.

    The optimizer inlines a computed column that is referenced once into the
    body of a higher-order function, which would recompute it for every array
    element; passing it through a one-element array keeps a single evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _fold(gaps: Column, found: Column, pieces: bool) -> Column:
    """Offsets of gaps or matches from their lengths, in time close to proportional to their number.

    Appending to an array copies it. So the pairs are cut into blocks, one fold
    finds where each block starts, and a fold per block fills its own short array.
    """
    pairs = F.zip_with(
        gaps,
        found,
        lambda g, m: F.struct(
            F.length(g).alias("g_len"), F.length(m).alias("m_len"), (g if pieces else m).alias("text")
        ),
    )
    size = lambda x: F.coalesce(x["g_len"], F.lit(0)) + F.coalesce(x["m_len"], F.lit(0))

    def block_starts(blocks: Column) -> Column:
        def step(acc: Column, block: Column) -> Column:
            after = F.aggregate(block, F.element_at(acc, -1), lambda n, x: n + size(x))
            return F.array_append(acc, after)

        return F.aggregate(blocks, F.array(F.lit(0)), step)

    def place(block: Column, start: Column) -> Column:
        init = F.struct(start.alias("pos"), F.array().cast(SPAN_TYPE).alias("out"))

        def step(acc: Column, x: Column) -> Column:
            gap_end = acc["pos"] + F.coalesce(x["g_len"], F.lit(0))
            after = acc["pos"] + size(x)
            first, last = (acc["pos"], gap_end) if pieces else (gap_end, after)
            span = F.struct(first.alias("start"), last.alias("end"), x["text"].alias("text"))
            out = F.when(x["text"].isNotNull(), F.array_append(acc["out"], span)).otherwise(acc["out"])
            return F.struct(after.alias("pos"), out.alias("out"))

        return F.aggregate(block, init, step, lambda acc: acc["out"])

    def in_blocks(all_pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_pairs), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda i: F.slice(all_pairs, i, BLOCK))

    def spans(blocks: Column) -> Column:
        starts = F.slice(block_starts(blocks), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, starts, place))

    folded = bind(bind(pairs, in_blocks), spans)
    return F.coalesce(folded, F.array().cast(SPAN_TYPE))


def cut_at(text: Column, pattern: str) -> Column:
    """``text`` as an array in which gaps and matches of ``pattern`` take turns, a gap first and last."""
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(NO_MARK)), pattern, f"{MARK}$0{MARK}")
    return F.split(marked, MARK, -1)


def matches_in(parts: Column) -> Column:
    """Offsets of the matches in an array that ``cut_at`` gives."""
    return bind(parts, lambda ps: _fold(F.filter(ps, lambda _, i: i % 2 == 0), F.filter(ps, lambda _, i: i % 2 == 1), pieces=False))


def _gaps_in(parts: Column) -> Column:
    return bind(parts, lambda ps: _fold(F.filter(ps, lambda _, i: i % 2 == 0), F.filter(ps, lambda _, i: i % 2 == 1), pieces=True))


def regex_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` with their offsets.

    Returns ``array<struct<start, end, text>>``; empty for NULL text. The
    pattern must not match the empty string.
    """
    return matches_in(cut_at(text, pattern))


def split_spans(text: Column, pattern: str) -> Column:
    """The pieces of ``text`` between matches of ``pattern``, with their offsets.

    Zero-width patterns cut without consuming characters.
    """
    return _gaps_in(cut_at(text, pattern))


def count_tokens(text: Column) -> Column:
    """Number of tokens in ``text``; 0 for empty or NULL text."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(TOKEN), 0)), F.lit(0))


def leading_space(text: Column) -> Column:
    """Length of the white space at the start of ``text``."""
    return F.length(F.regexp_extract(text, FLAGS + r"^\s+", 0))


def trailing_space(text: Column) -> Column:
    """Length of the white space at the end of ``text``."""
    return F.length(F.regexp_extract(text, FLAGS + r"\s+\z", 0))


def strip(text: Column) -> Column:
    """``text`` without leading and trailing Unicode white space."""
    return F.regexp_replace(text, FLAGS + r"^\s+|\s+\z", "")


_RUN = FLAGS + r"^(?:\p{L}+|\p{Nd}+)"

# Token widening looks at this many characters next to the match first; only
# a token that fills the whole window is measured on the rest of the text.
# This keeps the cost per match constant instead of growing with the note.
WIDEN_WINDOW = 64


def _run_length(text: Column) -> Column:
    return F.length(F.regexp_extract(text, _RUN, 0))


def _token_run(near: Column, whole: Column) -> Column:
    """Length of the token run at the start of ``near``, or of ``whole`` when it fills ``near``."""
    return F.when(_run_length(near) < WIDEN_WINDOW, _run_length(near)).otherwise(_run_length(whole))


# Counting to an offset takes time in proportion to it, so windows are read from pieces of this length.
PIECE = 4096


def text_pieces(norm: Column) -> Column:
    """``norm`` in pieces of ``PIECE`` characters, each with a window's length of its neighbours on either side."""
    return F.transform(
        F.sequence(F.lit(0), F.length(norm), F.lit(PIECE)),
        lambda i: norm.substr(F.greatest(i - WIDEN_WINDOW, F.lit(0)) + 1, F.lit(PIECE + 2 * WIDEN_WINDOW)),
    )


def _window(pieces: Column, at: Column, first: Column, length: Column) -> Column:
    """``length`` characters from ``first`` on, which lie less than a window's length from ``at``."""
    i = F.floor(at / PIECE).cast("int")
    return F.get(pieces, i).substr(first - F.greatest(i * PIECE - WIDEN_WINDOW, F.lit(0)) + 1, length)


def widen_start(norm: Column, pieces: Column, start: Column) -> Column:
    """Move ``start`` left to the first character of the token it falls in; ``pieces`` are those of ``norm``."""
    first = F.greatest(start + 1 - WIDEN_WINDOW, F.lit(0))
    near = F.reverse(_window(pieces, start, first, start + 1 - first))
    whole = F.reverse(norm.substr(F.lit(1), start + 1))
    return start - F.greatest(_token_run(near, whole) - 1, F.lit(0))


def widen_end(norm: Column, pieces: Column, end: Column) -> Column:
    """Move ``end`` right to the end of the token its last character falls in; ``pieces`` are those of ``norm``."""
    near = _window(pieces, end - 1, end - 1, F.lit(WIDEN_WINDOW))
    whole = norm.substr(end, F.length(norm))
    return end + F.greatest(_token_run(near, whole) - 1, F.lit(0))


def slice_text(text: Column, start: Column, end: Column) -> Column:
    """The code points ``[start, end)`` of ``text``."""
    return text.substr(start + 1, end - start)
