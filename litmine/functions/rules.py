"""The four rule shapes, compiled to native Spark column expressions.

* first   - the first matching rule gives the label (a CASE chain);
* all     - every matching rule, in rule order, optionally needing a context match
            anywhere in the text (an array of labels, joined last);
* measure - ordered patterns; each one's first hit is parsed and range-checked, else
            the next pattern is tried (COALESCE over guarded extracts);
* assert  - a cue and a negation give true, false or NULL (nested CASE).

All patterns are Java regular expressions run with UNIX_LINES and Unicode character
classes, so ``\\s``, ``\\b`` and ``.`` behave on prose with accents and no-break spaces
the way a reader expects. Nothing here leaves the JVM: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAGS = "(?dU)"


class Cue(str):
    """A pattern with plain ``parts``, of which every text that it matches has at least one.

    Finding a plain part takes a small fraction of the time of a pattern, so the texts without
    any are never searched with the pattern.
    """
    parts: tuple[str, ...]

    def __new__(cls, pattern: str, *parts: str) -> Cue:
        cue = super().__new__(cls, pattern)
        cue.parts = tuple(sorted(p for p in set(parts) if not any(q != p and q in p for q in parts)))
        return cue


def has_part(text: Column, pattern: str) -> Column | None:
    """Whether the text has a part of a :class:`Cue`; None for other patterns."""
    return reduce(or_, [text.contains(p) for p in pattern.parts]) if isinstance(pattern, Cue) else None


def rx(pattern: str) -> str:
    """Attach the engine-wide regex flags to a pattern."""
    return FLAGS + pattern


def lowered_text(*cols: Column | str) -> Column:
    """Space-joined text of the given columns, NULL as empty, lower-cased."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.lower(F.concat_ws(" ", *parts))


def matches(text: Column, pattern: str) -> Column:
    part, found = has_part(text, pattern), text.rlike(rx(pattern))
    return found if part is None else part & found


def extract(text: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match, NULL when the pattern does not match."""
    part, found = has_part(text, pattern), F.nullif(F.regexp_extract(text, rx(pattern), group), F.lit(""))
    return found if part is None else F.when(part, found)


def first_label(text: Column, rules: Sequence[tuple[str, str]], default=None) -> Column:
    """*first* shape: label of the first rule whose pattern matches."""
    expr = None
    for label, pattern in rules:
        cond = matches(text, pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    default_col = F.lit(default).cast("string")
    return expr.otherwise(default_col) if expr is not None else default_col


def all_labels(text: Column, rules: Sequence[tuple]) -> Column:
    """*all* shape: array of labels of every matching rule, in rule order.

    A rule is ``(label, pattern)`` or ``(label, pattern, context)``; with a context the
    label also needs the context pattern to occur somewhere in the text.
    """
    items = []
    for rule in rules:
        label, pattern = rule[0], rule[1]
        cond = matches(text, pattern)
        if len(rule) > 2 and rule[2]:
            cond = cond & matches(text, rule[2])
        items.append(F.when(cond, F.lit(label)))
    return F.array_compact(F.array(*items))


def join_labels(labels: Column, default=None) -> Column:
    """Join an array of labels with ``_``; an empty array gives the default."""
    return F.when(F.size(labels) > 0, F.array_join(labels, "_")).otherwise(
        F.lit(default).cast("string"))


def number(text: Column, pattern: str, group: int = 1) -> Column:
    """First hit of a pattern, whose group is a plain decimal number, as a double."""
    part, found = has_part(text, pattern), F.regexp_extract(text, rx(pattern), group).try_cast("double")
    return found if part is None else F.when(part, found)


def only_if(value: Column, condition: Callable[[Column], Column]) -> Column:
    """The value where it meets the condition, else NULL. The value is computed once, which
    ``when(condition(value), value)`` doesn't ensure."""
    return F.get(F.filter(F.array(value), condition), F.lit(0))


def first_valid(values: Sequence[Column], lo: float, hi: float) -> Column:
    """*measure* shape: first candidate that exists and lies within [lo, hi]."""
    return F.coalesce(*(only_if(v, lambda n: (n >= lo) & (n <= hi)) for v in values))


def assertion(text: Column, cue: str | None, negation: str,
              negation_first: bool = False) -> Column:
    """*assert* shape: true, false or NULL from a cue and a document-wide negation.

    With ``negation_first`` a negation alone decides false; otherwise a negation only
    turns a present cue into false.
    """
    neg = matches(text, negation)
    if cue is None:
        return F.when(neg, F.lit(False))
    has_cue = matches(text, cue)
    if negation_first:
        return F.when(neg, F.lit(False)).when(has_cue, F.lit(True))
    return F.when(has_cue, ~neg)
