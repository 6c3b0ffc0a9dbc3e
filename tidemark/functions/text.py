"""Column expressions that repair the format of raw values, never their content.

Text is cleaned in Arrow batches, each different value of a batch once.  As built-in
expressions, regular expressions on every value of every column took most of a load's time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs), stripped from both ends of text:
# space, no-break space, ogham space mark, en quad through hair space,
# narrow no-break space, medium mathematical space, ideographic space.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)
# Blanks that aren't one space: a run of ASCII space, tab, newline, carriage return or form feed, or one of the last four.
_BLANK_RUN = r"[ \t\n\r\f]{2,}|[\t\n\r\f]"


def _by_value(repair: Callable[[pa.Array], pa.Array]) -> Callable[[Column], Column]:
    """A function of text columns that repairs each different value of a batch once."""
    @F.arrow_udf("string")
    def clean_and_trim(text: pa.Array) -> pa.Array:
        found = text.dictionary_encode()
        return repair(found.dictionary).take(found.indices)
    return clean_and_trim


def _cleaned(text: pa.Array) -> pa.Array:
    kept = pc.replace_substring_regex(pc.utf8_trim(text, SPACE_SEPARATORS), _BLANK_RUN, " ")
    return pc.if_else(pc.equal(kept, ""), pa.scalar(None, kept.type), kept)


def clean_text(col: Column | str) -> Column:
    """Strip space separators from both ends, then collapse each run of
    whitespace to one space; an empty result becomes NULL.  Case and accents
    are kept.  Trimming happens first, so a tab at either end survives as a
    space."""
    return _by_value(_cleaned)(F.col(col) if isinstance(col, str) else col)


def fold_text(col: Column | str) -> Column:
    """Cleaned and lower-cased text, for categories spelled in any case."""
    return F.lower(clean_text(col))


def parse_date(col: Column | str, formats) -> Column:
    """Read cleaned text as a date by the first layout whose shape matches;
    impossible calendar dates and anything else give NULL.

    ``formats`` holds (shape regex, separator, part order) triples such as
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "-", "ymd").  Text of any shape is
    rewritten in ISO order and cast, which validates the calendar date without
    a per-row formatter."""
    def iso(text: str | None) -> str | None:
        for shape, sep, order in formats:
            if text and re.search(shape, text):
                parts = text.split(sep)
                return "-".join(parts[order.index(p)] for p in "ymd")
        return None

    def rewritten(text: pa.Array) -> pa.Array:
        return pa.array([iso(x) for x in _cleaned(text).to_pylist()], text.type)
    return _by_value(rewritten)(F.col(col) if isinstance(col, str) else col).try_cast("date")


def map_alias(col: Column | str, aliases: dict[str, str]) -> Column:
    """Canonical value of lower-cased cleaned text through a small alias map;
    unknown spellings give NULL."""
    key = fold_text(col)
    if not aliases:
        return F.lit(None).cast("string")
    # One literal, folded once, whatever the number of aliases.
    literal = F.from_json(F.lit(json.dumps(aliases)), "map<string,string>")
    return F.try_element_at(literal, key)


def digit_shape(col: Column | str) -> Column:
    """Raw text with every ASCII digit replaced by 9: the shape of a value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[0-9]", "9")
