"""Bank memo parsing.

Commission deposits carry a free-text memo such as
``DEP Corvane Re COMM POL7``.  Two parsers exist:

* the *coded* parser of the legacy pipeline, kept exactly, defects
  included: the insurer is the second single-space-separated field, so a
  two-word insurer keeps only its first word, and a memo without a policy
  number becomes its own policy number;
* the *documented* parser, which collapses white space, matches keywords
  in any case, takes the insurer between ``DEP`` and ``COMM`` and returns
  NULL for whatever it cannot find.

Both are plain column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "POL" + digits, the policy number inside a memo (coded parser: upper case only).
CODED_POLICY_PATTERN = r"POL[0-9]+"
# White-space characters that the documented parser folds into one space.
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"
# Documented insurer: text after a leading "DEP " up to the first " COMM".
DOCUMENTED_INSURER_PATTERN = r"(?i)^DEP (.*?) COMM"
# Documented policy number: "POL" + digits in any case.
DOCUMENTED_POLICY_PATTERN = r"(?i)POL[0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coded_insurer(description: str | Column) -> Column:
    """Second single-space-separated field of the memo; NULL when empty or missing.

    Cut out with two ``substring_index`` calls, which do not split the whole
    memo into an array the way ``split_part`` does.
    """
    d = _col(description)
    second = F.substring_index(F.substring_index(d, " ", 2), " ", -1)
    return F.nullif(F.when(F.instr(d, " ") > 0, second).otherwise(F.lit("")), F.lit(""))


def last_match(text: Column, pattern: str) -> Column:
    """The last non-overlapping match of ``pattern`` in ``text``, or NULL.

    For ``POL`` + digits this is the match starting at the last position
    where ``POL`` is followed by a digit, with all of its digits: no such
    start can fall inside an earlier match.  One left-to-right scan, no
    backtracking over the whole memo.
    """
    return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 0), F.lit(-1))


def coded_policy_number(description: str | Column) -> Column:
    """Last ``POL<digits>`` of the memo (across line breaks), or the whole memo when there is none."""
    d = _col(description)
    return F.coalesce(last_match(d, CODED_POLICY_PATTERN), d)


def normalized_memo(description: str | Column) -> Column:
    """Memo with every white-space run folded to one space, ends trimmed."""
    return F.trim(F.regexp_replace(_col(description), WHITESPACE_RUN, " "))


def documented_insurer(description: str | Column) -> Column:
    """Insurer between a leading ``DEP`` and the first ``COMM``; NULL if absent."""
    return F.nullif(F.regexp_extract(normalized_memo(description), DOCUMENTED_INSURER_PATTERN, 1), F.lit(""))


def documented_policy_number(description: str | Column) -> Column:
    """Last ``POL<digits>`` in any case, upper-cased; NULL if absent.

    White space never occurs inside a match, so the raw memo is searched.
    """
    return F.upper(last_match(_col(description), DOCUMENTED_POLICY_PATTERN))
