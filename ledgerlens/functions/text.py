"""Text normalisation expressions.

Spark's ``initcap`` only splits words on spaces, so ``e-mart`` would stay
``E-mart``.  Labels here are title-cased per run of letters instead: the text
is cut into alternating letter and non-letter runs with a Unicode regex, the
first letter of each letter run is upper-cased and the rest lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUNS = r"(\p{L}+|\P{L}+)"


def collapse_spaces(c: Column) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def title_case_runs(c: Column) -> Column:
    """Upper-case the first letter of each letter run, lower-case the rest.

    ``o'malley's`` becomes ``O'Malley'S``, ``UPI`` becomes ``Upi`` and
    ``e-mart`` becomes ``E-Mart``.  NULL stays NULL.
    """
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    # Text made of letters and single spaces only (most labels) needs no run
    # splitting: each word is one letter run, and initcap is a plain
    # code-generated expression, unlike the lambda over the runs.
    simple = c.rlike(r"^\p{L}+( \p{L}+)*$")
    return F.when(simple, F.initcap(c)).when(c.isNotNull(), F.array_join(cased, ""))


def clean_label(c: Column) -> Column:
    """Collapse white space, trim, then title-case each letter run."""
    return title_case_runs(collapse_spaces(c))


def sentence_case(c: Column) -> Column:
    """Keep only the first character upper-cased (``Credit Note`` -> ``Credit note``)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))
